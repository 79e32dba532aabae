"""Streaming reads of delivery folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from districtflow.sources.tables import table_path


def stream_pattern(folder: str, name: str) -> str:
    """A path pattern matching exactly the Parquet data of table ``name`` (file or folder).

    The file stream source lists a pattern, not a single file, so the first
    character becomes a one-letter class: '{folder}/[b]uilding_loads.parquet'.
    """
    path = table_path(folder, name)
    head, _, base = path.rpartition("/")
    return f"{head}/[{base[0]}]{base[1:]}"


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of a table as a stream (schema taken from the data once, then fixed)."""
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_pattern(folder, name))
