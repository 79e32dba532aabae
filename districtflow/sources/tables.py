"""Reading the raw input tables.

Each raw table is one Parquet dataset ``{folder}/{name}.parquet``. Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "building_loads", "building_sidecars", "building_stock", "weather_hours",
    "gauge_readings", "heat_sources", "heat_targets", "tech_catalog",
    "cost_params", "power_curves", "pv_weights", "tech_sheet",
    "scalar_params", "site_gauges", "model_components",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw input table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the raw tables of one data folder: ``Tables(spark, path).building_loads``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
