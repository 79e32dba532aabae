"""Demand queries and the whole demand job over a data folder.

Each query function takes (spark, data folder) and returns a lazy DataFrame; the
``run_*`` job writes the results and side reports to an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from districtflow.operators import benchmarks, demand, loads as load_ops
from districtflow.sources.sinks import write_partitioned
from districtflow.sources.tables import Tables


def carrier_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return demand.carrier_demand(t.building_loads, t.building_sidecars)


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return demand.hourly_demand(t.building_loads, t.building_sidecars)


def demand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return demand.demand_profiles(t.building_loads, t.building_sidecars)


def annual_demand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return demand.annual_demand_totals(t.building_loads, t.building_sidecars)


def scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.scenario_comparison(annual_demand_totals(spark, data_dir))


def district_peak_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.district_peak_loads(hourly_demand(spark, data_dir))


def load_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return load_ops.load_file_checks(t.building_loads, t.building_sidecars)


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the load files that fail their checks, for repair and redelivery."""
    t = Tables(spark, data_dir)
    return load_ops.load_quarantine(t.building_loads, t.building_sidecars)


def load_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often simulations are revised, and how much of a file changes each time."""
    return load_ops.delivery_history(Tables(spark, data_dir).building_loads)


def specific_heat_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat demand per square metre against similar buildings, to find wrong floor areas or units before they distort demand."""
    t = Tables(spark, data_dir)
    return benchmarks.specific_heat_benchmark(t.building_loads, t.building_sidecars)


def sidecar_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return load_ops.sidecar_pairing(t.building_loads, t.building_sidecars)


def scenario_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ops.scenario_keys(Tables(spark, data_dir).building_loads)


def match_building_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return load_ops.match_building_cluster(t.building_loads, t.building_stock)


def run_demand_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Whole demand job: profiles partitioned by site and scenario, annual totals alongside,
    and the list of load files left out (missing sidecar or incomplete hours)."""
    t = Tables(spark, data_dir)
    stats = demand.hourly_series_stats(t.building_loads, t.building_sidecars).cache()
    try:
        profiles = demand.normalize_profiles(stats)
        totals = demand.annual_totals_from_stats(stats)
        skipped = demand.skipped_files(t.building_loads, t.building_sidecars)
        paths = {
            "profiles": write_partitioned(profiles, f"{out_dir}/demand_profiles", ["site", "scenario"]),
            "totals": write_partitioned(totals, f"{out_dir}/annual_demand_totals", ["site"]),
            "quarantine": write_partitioned(load_quarantine(spark, data_dir), f"{out_dir}/load_quarantine", ["site"]),
            "skipped_files": write_partitioned(skipped, f"{out_dir}/skipped_load_files", []),
        }
    finally:
        stats.unpersist()
    return paths
