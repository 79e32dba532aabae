"""Plausibility of simulated buildings: heat demand per square metre against others of the same cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from districtflow.operators.loads import FILE_KEY, HOURS_PER_YEAR, current_versions
from districtflow.session import materialize


def building_facts(sidecars: DataFrame) -> DataFrame:
    """``cluster`` (if text) and ``floor_area`` (if a number) of each sidecar; null where it isn't valid JSON."""
    # Read as the only element of a list, so that text after the document is an error or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("sidecar_json"), F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()

    def field(name: str, kinds: str, result: str) -> Column:
        value = F.try_variant_get(listed, f"$[0].{name}", "variant")
        return F.when(alone & F.schema_of_variant(value).rlike(kinds), F.try_variant_get(listed, f"$[0].{name}", result))

    return sidecars.select(*FILE_KEY, field("cluster", "^STRING$", "string").alias("cluster"),
                           field("floorArea", "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "double").alias("floor_area")).dropDuplicates(FILE_KEY)


def grouped_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Exact ``median`` and number ``n`` of the non-null values of each key.

    Approximate quantiles just below and above the middle leave few values to sort, so that no task holds a whole
    group, however large. Equal values are counted, not repeated.
    """
    values = rows.select(key, F.col(value).alias("x")).dropna()
    around = values.groupBy(key).agg(F.count("*").alias("n"), F.percentile_approx("x", [0.49, 0.51], 10000).alias("middle"))
    # All values below the middle are one row, whose x is null.
    counted = (values.join(around, key).where(F.col("x") <= F.col("middle")[1])
               .groupBy(key, "n", F.when(F.col("x") >= F.col("middle")[0], F.col("x")).alias("x")).agg(F.count("*").alias("times")))
    ranked = counted.withColumn("rank", F.sum("times").over(Window.partitionBy(key).orderBy(F.col("x").asc_nulls_first())))
    lower, upper = (F.min(F.when(F.col("rank") >= F.floor((F.col("n") + more) / 2), F.col("x"))) for more in (1, 2))
    return ranked.groupBy(key, "n").agg(((lower + upper) / 2).alias("median"))


def specific_heat_benchmark(loads: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Yearly heat demand per square metre of every load file with a sidecar, and its ratio to its cluster's median.

    Only the latest delivery and hours 0-8759 count. Files without a positive floor area have no such value and
    are nobody's peers; files without a cluster have no peers.
    """
    zero, in_year = F.lit(0.0), F.col("row_pos").between(0, HOURS_PER_YEAR - 1)
    hourly = F.when(in_year & F.coalesce("space_heat", "dhw").isNotNull(), F.coalesce("space_heat", zero) + F.coalesce("dhw", zero))
    heat = current_versions(loads).groupBy(*FILE_KEY).agg(F.sum(hourly).alias("heat_kwh"))
    files = materialize(heat.join(building_facts(sidecars), FILE_KEY).withColumn(
        "heat_kwh_m2", F.when(F.col("floor_area") > 0, F.col("heat_kwh") / F.col("floor_area"))))
    medians = grouped_median(files, "cluster", "heat_kwh_m2").withColumnsRenamed({"n": "n_peers", "median": "median_kwh_m2"})
    return files.join(medians, "cluster", "left").select(
        *FILE_KEY, "cluster", "floor_area", "heat_kwh", "heat_kwh_m2", F.coalesce("n_peers", F.lit(0).cast("long")).alias("n_peers"), "median_kwh_m2",
        F.when(F.col("median_kwh_m2") != 0, F.col("heat_kwh_m2") / F.col("median_kwh_m2")).alias("ratio"))
