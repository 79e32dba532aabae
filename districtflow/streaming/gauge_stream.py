"""Hourly gauge means kept up to date from a stream of readings, late readings included.

The table has two parts, both only ever appended to. ``readings`` holds the accepted readings by month; a reading
that is stored already is not stored again, so overlapping exports take no room. ``hours`` holds the means of every
clock hour that a micro-batch touched, computed from the readings of those months alone. Per hour the row of the
latest batch counts.

A batch that is repeated after a restart finds its readings stored and writes the same hours again, which changes
nothing. No state is kept between batches, so files may overlap in time and a late backfill is like any other file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from districtflow.functions.columns import hour_floor
from districtflow.operators.gauges import READING_KEY, clock_hour_means, latest_readings, typed_readings
from districtflow.session import checkpoint_root, fresh_subfolder
from districtflow.streaming.sources import read_stream

READINGS = "gauge string, metric string, ts timestamp_ntz, value double, received_at timestamp_ntz, month int"
HOURS = "gauge string, metric string, hour_start timestamp_ntz, value double, n_values long, batch_id long"


def _stored_readings(spark: SparkSession, table_path: str, months: list[int]) -> DataFrame:
    return spark.read.schema(READINGS).parquet(f"{table_path}/readings").where(F.col("month").isin(months))


def _hour_key() -> Column:
    return F.struct("gauge", "metric", hour_floor(F.col("ts")).alias("hour_start"))


def _add_readings(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = typed_readings(batch).filter(F.col("ts").isNotNull())
        arrived = latest_readings(typed).withColumn("month", F.year("ts") * 100 + F.month("ts")).persist()
        months = [row["month"] for row in arrived.select("month").distinct().collect()]  # twelve a year at most
        key = F.struct(*READING_KEY, "received_at", "value")
        known = _stored_readings(spark, table_path, months).select(key.alias("_key"))
        (arrived.withColumn("_key", key).join(known, "_key", "left_anti").drop("_key").repartition("month")
         .write.mode("append").partitionBy("month").parquet(f"{table_path}/readings"))

        touched = arrived.select(_hour_key().alias("_hour")).distinct()
        readings = _stored_readings(spark, table_path, months).withColumn("_hour", _hour_key()).join(touched, "_hour", "left_semi")
        (clock_hour_means(latest_readings(readings)).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(f"{table_path}/hours"))
        arrived.unpersist()
    return write


def read_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    """Mean and count of non-null readings for every clock hour that has a reading."""
    hours = spark.read.schema(HOURS).parquet(f"{table_path}/hours")
    latest = hours.groupBy("gauge", "metric", "hour_start").agg(F.max_by(F.struct("value", "n_values"), "batch_id").alias("latest"))
    return latest.select("gauge", "metric", "hour_start", "latest.value", "latest.n_values")


def run_gauge_stream(spark: SparkSession, readings: DataFrame, table_path: str, checkpoint_path: str,
                     available_now: bool = True):
    """Start (or resume) adding the readings of a streaming DataFrame to the table."""
    # Appending no rows creates what is missing, so that the first batch and readers find both parts.
    spark.createDataFrame([], READINGS).write.mode("append").partitionBy("month").parquet(f"{table_path}/readings")
    spark.createDataFrame([], HOURS).write.mode("append").parquet(f"{table_path}/hours")
    writer = readings.writeStream.foreachBatch(_add_readings(table_path)).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def gauge_hourly_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the gauge readings of a data folder into a fresh table and return the hourly means."""
    root = fresh_subfolder(checkpoint_root(spark), "gauge-hourly")
    stream = read_stream(spark, data_dir, "gauge_readings", max_files_per_trigger)
    run_gauge_stream(spark, stream, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_hourly(spark, f"{root}/table")
