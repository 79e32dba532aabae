"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _lower_ascii(text: pa.Array) -> pa.Array:
    return pc.ascii_lower(text)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is, unlike SQL's ``lower``."""
    return F.arrow_udf(_lower_ascii, "string")(text)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches, so that what a task makes of them takes little memory at a time.

    At the end unused memory goes back, as workers outlive their task and share the executor with what runs next.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()
