"""Stock queries and the stock and building-specification jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from districtflow.operators import stock as ops
from districtflow.operators.loads import match_building_cluster
from districtflow.sources.sinks import write_partitioned
from districtflow.sources.tables import Tables


def merge_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.merge_stock(Tables(spark, data_dir).building_stock)


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.growth_rates(Tables(spark, data_dir).building_stock)


def project_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = Tables(spark, data_dir).building_stock
    return ops.project_stock(ops.merge_stock(stock), ops.growth_rates(stock))


def reallocate_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reallocate_vintage(project_stock(spark, data_dir))


def stock_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stock_projection(Tables(spark, data_dir).building_stock)


def split_existing_new(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = Tables(spark, data_dir).building_stock
    return ops.split_existing_new(ops.stock_projection(stock), ops.growth_rates(stock))


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scenario_grid(Tables(spark, data_dir).weather_hours)


def building_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.building_specs(t.building_stock, t.weather_hours)


def simulation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned buildings without result files, and files that nobody planned."""
    t = Tables(spark, data_dir)
    return ops.simulation_gaps(building_specs(spark, data_dir), t.building_loads,
                               match_building_cluster(t.building_loads, t.building_stock), ops.growth_rates(t.building_stock))


def run_stock_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Projected stock, one table per topology partitioned by site."""
    projection = stock_projection(spark, data_dir)
    return {"stock_projection": write_partitioned(projection, f"{out_dir}/stock_projection",
                                                  ["topology", "site"])}


def run_building_specs_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """One nested JSON document per site and scenario: weather file and building map."""
    docs = ops.building_spec_documents(building_specs(spark, data_dir))
    return {"building_specs": write_partitioned(docs, f"{out_dir}/building_specs",
                                                ["site", "scenario_name"], fmt="json")}
