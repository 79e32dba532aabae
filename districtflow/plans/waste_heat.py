"""Waste-heat queries and the whole waste-heat job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from districtflow.operators import demand, waste_heat as ops
from districtflow.session import materialize_columns
from districtflow.sources.sinks import write_partitioned
from districtflow.sources.tables import Tables


def classify_heat_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.classify_heat_sources(Tables(spark, data_dir).heat_sources)


def operating_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.operating_windows(Tables(spark, data_dir).heat_sources)


def availability_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.availability_mask(Tables(spark, data_dir).heat_sources, year=2025)


def monthly_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_weights(Tables(spark, data_dir).heat_sources)


def base_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.base_shapes(demand.demand_profiles(t.building_loads, t.building_sidecars, beside_heat=("cool",)))


def disaggregate_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.disaggregate_annual(t.heat_sources, base_shapes(spark, data_dir))


def rescale_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.rescale_to_targets(t.heat_sources, base_shapes(spark, data_dir), t.heat_targets)


def waste_heat_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.waste_heat_profiles(rescale_to_targets(spark, data_dir))


def _demand_and_waste_heat(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Hourly profiles of central heat and cooling, and waste-heat potentials; the loads are read once for both."""
    t = Tables(spark, data_dir)
    # Every building has a cooling series, so every scenario stays.
    names = [name for names in ops.SHAPE_SERIES.values() for name in names]
    profiles = materialize_columns(demand.demand_profiles(t.building_loads, t.building_sidecars, beside_heat=("cool",)).filter(F.col("name").isin(*names)).drop("ts"))
    rescaled = ops.rescale_to_targets(t.heat_sources, ops.base_shapes(profiles), t.heat_targets)
    return profiles, ops.waste_heat_profiles(rescaled)


def waste_heat_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of central heat demand that waste heat can cover, and the peak left for other plants."""
    return ops.waste_heat_coverage(*_demand_and_waste_heat(spark, data_dir))


def heat_storage_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """How large a heat store a district needs to use its waste heat fully, and how much demand that covers."""
    return ops.heat_storage_need(ops.demand_and_potential(*_demand_and_waste_heat(spark, data_dir)))


def run_waste_heat_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Wide sequence table per site and scenario, plus yearly totals next to their targets."""
    from districtflow.operators.assembly import pivot_sequences

    t = Tables(spark, data_dir)
    profiles = waste_heat_profiles(spark, data_dir).cache()
    try:
        wide = pivot_sequences(profiles.withColumnRenamed("kwh", "value"),
                               [f"heatpump_{k}{ops.POTENTIAL_SUFFIX}" for k in ("ht", "mt", "nt", "office")])
        report = ops.yearly_target_report(profiles, t.heat_targets)
        return {
            "sequences": write_partitioned(wide, f"{out_dir}/waste_heat_sequences", ["site", "scenario"]),
            "target_report": write_partitioned(report, f"{out_dir}/waste_heat_target_report", []),
        }
    finally:
        profiles.unpersist()
