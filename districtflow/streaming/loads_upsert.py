"""Current load table kept up to date from a stream of load-file deliveries.

A delivery is all rows of one (site, folder, building, delivered_at). Each
micro-batch appends, per file, the rows of its latest delivery in the batch. The
current version of a file is the rows of its latest ``delivered_at``, identical
rows once. Rows of older deliveries therefore disappear even at row positions the
newer delivery lacks, whatever order deliveries arrive in, and a batch that is
repeated after a restart changes nothing.

``compact_current`` writes the current rows alone into a new table. The stream goes
on from there with the same checkpoint, and the old table can be deleted by whoever
owns it, so storage and the cost of reading follow the current loads and not their
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from districtflow.operators.loads import FILE_KEY, current_versions
from districtflow.session import checkpoint_root, fresh_subfolder, remove_subfolder
from districtflow.streaming.sources import read_stream

LOAD_COLUMNS = ["site", "folder", "building", "row_pos", "plug_loads", "emob", "space_heat", "dhw",
                "space_cool", "process_cool", "delivered_at"]


def _upsert_batch(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        current_versions(batch.select(*LOAD_COLUMNS)).write.mode("append").parquet(table_path)
    return write


def run_loads_upsert(spark: SparkSession, deliveries: DataFrame, table_path: str, checkpoint_path: str,
                     available_now: bool = True):
    """Start (or resume) the upsert stream from a streaming DataFrame of load rows."""
    writer = (deliveries.writeStream.foreachBatch(_upsert_batch(table_path))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current loads table: per file the rows of its latest delivery, identical rows once."""
    stored = spark.read.parquet(table_path).select(*LOAD_COLUMNS)
    return current_versions(stored)


def compact_current(spark: SparkSession, table_path: str, new_table_path: str) -> str:
    """Write the current rows as a new table, from which the stopped stream can go on; the old one stays as it is."""
    read_current(spark, table_path).repartition(*FILE_KEY).write.parquet(new_table_path)
    return new_table_path


def loads_current_upsert(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the load deliveries of a data folder into a fresh table and return it without superseded deliveries."""
    root = checkpoint_root(spark)
    deliveries, current = fresh_subfolder(root, "load-deliveries"), fresh_subfolder(root, "loads-current")
    stream = read_stream(spark, data_dir, "building_loads", max_files_per_trigger)
    run_loads_upsert(spark, stream, f"{deliveries}/table", f"{current}/checkpoint").awaitTermination()
    compact_current(spark, f"{deliveries}/table", f"{current}/table")
    remove_subfolder(spark, deliveries)
    return spark.read.parquet(f"{current}/table")
