"""Gauge, COP and heat-pump capacity queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from districtflow.operators import gauges, heat_pumps as ops
from districtflow.plans import waste_heat
from districtflow.sources.sinks import write_partitioned
from districtflow.sources.tables import Tables


def parse_gauge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gauges.parse_gauge_readings(Tables(spark, data_dir).gauge_readings)


def resample_gauge_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return gauges.resample_hourly(parse_gauge_readings(spark, data_dir))


def canal_heat_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    return gauges.canal_heat_potential(parse_gauge_readings(spark, data_dir))


def source_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = Tables(spark, data_dir).gauge_readings
    return ops.source_temperatures(readings, gauges.resample_hourly(gauges.parse_gauge_readings(readings)))


def waste_heat_cops(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.waste_heat_cops(source_temperatures(spark, data_dir))


def align_energy_cop(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.align_energy_cop(waste_heat.rescale_to_targets(spark, data_dir))


def percentile_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.percentile_capacity(align_energy_cop(spark, data_dir))


def capacity_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.capacity_diagnostics(align_energy_cop(spark, data_dir))


def static_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.static_capacity(Tables(spark, data_dir).heat_targets)


def heat_pump_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.heat_pump_capacities(percentile_capacity(spark, data_dir), static_capacity(spark, data_dir))


def run_gauge_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Parsed readings, plus the quarantined rows whose date cannot be read."""
    readings = Tables(spark, data_dir).gauge_readings
    return {
        "readings": write_partitioned(gauges.parse_gauge_readings(readings), f"{out_dir}/gauge_readings",
                                      ["gauge", "metric"]),
        "quarantine": write_partitioned(gauges.unreadable_readings(readings),
                                        f"{out_dir}/gauge_readings_quarantine", []),
    }


def run_cop_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """One wide COP table (one column per heat pump) per gauge and year."""
    from districtflow.operators.assembly import pivot_sequences

    cops = waste_heat_cops(spark, data_dir)
    names = [c + ops.COP_SUFFIX for c in ops.COMPONENTS]
    wide = pivot_sequences(cops.withColumnRenamed("cop", "value"), names, keys=["gauge", "year"])
    return {"cops": write_partitioned(wide, f"{out_dir}/heat_pump_cops", ["gauge", "year"])}


def run_capacity_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """One capacity table per site and scenario."""
    caps = heat_pump_capacities(spark, data_dir)
    return {"capacities": write_partitioned(caps, f"{out_dir}/heat_pump_capacities", ["site", "scenario"])}
