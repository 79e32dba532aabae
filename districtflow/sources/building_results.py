"""Raw results of the load simulator: a folder tree with an hourly CSV file and a JSON sidecar per building.

Files lie in ``{root}/{site}/{folder}/{building}.csv`` and ``.json``. A file holds one year of hours, so it is
read whole and its lines keep their position, which is the hour of the year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from districtflow.operators.loads import FILE_KEY, MEASURES, sidecar_info
from districtflow.sources.files import path_names

#: Column of each measure in the CSV files.
CSV_COLUMNS = dict(zip(MEASURES, ["plugLoadsProfile", "emobProfile", "spaceHeatProfile", "dhwProfile", "spaceCoolProfile", "processCoolProfile"]))


def _file_key(path: Column) -> list[Column]:
    """site, folder and building of a file from its path, with umlauts and blanks as they are on disk."""
    names = path_names(path, 3)
    return [F.get(names, 0).alias("site"), F.get(names, 1).alias("folder"), F.regexp_replace(F.get(names, 2), r"\.[^.]*$", "").alias("building")]


def _files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    files = spark.read.text(root, wholetext=True, pathGlobFilter=f"*.{suffix}", recursiveFileLookup=True)
    return files.select(*_file_key(F.col("_metadata.file_path")), "value")


def read_building_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per CSV line of every building that has both files.

    Columns: site, folder, building, building_type, hour_idx (line after the header, from 0) and the six
    measures. CSV columns are found by name; empty and missing ones are null. An unreadable sidecar gives a null
    type, and its building still counts.
    """
    lines = F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")
    csv = _files(spark, root, "csv").withColumn("lines", lines).withColumn("header", F.transform(F.split(F.get("lines", F.lit(0)), ","), F.trim))
    rows = csv.select(*FILE_KEY, "header", F.posexplode(F.slice("lines", F.lit(2), F.size("lines"))).alias("hour_idx", "line")).withColumn(
        "fields", F.split("line", ","))

    def measure(name):
        position = F.array_position("header", CSV_COLUMNS[name]).cast("int")
        return F.when(position > 0, F.get("fields", position - 1).try_cast("double")).alias(name)

    sidecars = sidecar_info(_files(spark, root, "json").withColumnRenamed("value", "sidecar_json")).select(*FILE_KEY, "building_type")
    return rows.join(sidecars, FILE_KEY).select(*FILE_KEY, "building_type", "hour_idx", *map(measure, MEASURES))


def unpaired_results(spark: SparkSession, root: str) -> DataFrame:
    """CSV files without a sidecar and sidecars without a CSV file: site, folder, building and what is missing."""
    found = [_files(spark, root, suffix).select(*FILE_KEY, F.lit(suffix).alias("suffix")) for suffix in ("csv", "json")]
    return found[0].unionByName(found[1]).groupBy(*FILE_KEY).agg(F.collect_set("suffix").alias("there")).filter(F.size("there") == 1).select(
        *FILE_KEY, F.when(F.array_contains("there", "csv"), "json").otherwise("csv").alias("missing"))
