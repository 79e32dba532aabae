"""Weather, solar, PV, wind and air-COP queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from districtflow.operators import weather as ops
from districtflow.sources.sinks import write_partitioned
from districtflow.sources.tables import Tables


def weather_year_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weather_year_resolution(Tables(spark, data_dir).weather_hours)


def diffuse_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.diffuse_fraction(Tables(spark, data_dir).weather_hours)


def weather_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weather_quality_check(Tables(spark, data_dir).weather_hours)


def solar_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.solar_position(Tables(spark, data_dir).weather_hours)


def plane_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.plane_irradiance(Tables(spark, data_dir).weather_hours)


def solar_thermal_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.solar_thermal_yield(Tables(spark, data_dir).weather_hours)


def pv_orientation_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pv_orientation_yield(Tables(spark, data_dir).weather_hours)


def pv_feedin(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.pv_feedin(t.weather_hours, t.pv_weights, t.building_stock)


def hub_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hub_wind_speed(Tables(spark, data_dir).weather_hours)


def wind_feedin(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.wind_feedin(t.weather_hours, t.power_curves)


def air_source_cop(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.air_source_cop(Tables(spark, data_dir).weather_hours)


def share_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from districtflow.operators.quality import share_sum_check as check

    return check(Tables(spark, data_dir).pv_weights)


def run_weather_check_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Quality report per weather file and the quarantined rows of failing files."""
    weather = Tables(spark, data_dir).weather_hours
    report = ops.weather_quality_check(weather)
    failing = report.filter("not ok").select("station", "weather_file")
    bad_rows = weather.join(failing, ["station", "weather_file"], "left_semi")
    return {"report": write_partitioned(report, f"{out_dir}/weather_quality", []),
            "quarantine": write_partitioned(bad_rows, f"{out_dir}/weather_quarantine", ["station"])}


def run_solar_thermal_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """One solar-heat yield series per weather file."""
    return {"yield": write_partitioned(solar_thermal_yield(spark, data_dir), f"{out_dir}/solar_thermal_yield",
                                       ["station", "weather_file"])}


def run_pv_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Feed-in series per site and weather file, and the weather files skipped by the quality check."""
    weather = Tables(spark, data_dir).weather_hours
    return {"feedin": write_partitioned(pv_feedin(spark, data_dir), f"{out_dir}/pv_feedin", ["site", "weather_file"]),
            "skipped": write_partitioned(ops.skipped_weather_files(weather), f"{out_dir}/pv_skipped_weather", [])}


def run_wind_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """One feed-in series per weather file and turbine."""
    return {"feedin": write_partitioned(wind_feedin(spark, data_dir), f"{out_dir}/wind_feedin",
                                        ["weather_file", "turbine"])}
