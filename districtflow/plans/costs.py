"""Catalogue, cost and air heat-pump queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from districtflow.operators import air_heat_pumps as air, catalog, costs, loads as load_ops, stock
from districtflow.sources.sinks import write_partitioned
from districtflow.sources.tables import Tables


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.clean_catalog(Tables(spark, data_dir).tech_catalog)


def normalize_catalog_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.normalize_catalog_units(clean_catalog(spark, data_dir))


def add_catalog_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.add_catalog_surcharge(normalize_catalog_units(spark, data_dir))


def forecast_cost_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.forecast_cost_curves(add_catalog_surcharge(spark, data_dir))


def carry_forward_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.carry_forward_parameters(add_catalog_surcharge(spark, data_dir))


def map_catalog_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_candidates(Tables(spark, data_dir).tech_catalog)


def catalog_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_parameters(Tables(spark, data_dir).tech_catalog)


def unpivot_years_with_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.unpivot_years_with_sources(Tables(spark, data_dir).tech_sheet)


def annual_capacity_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.annual_capacity_costs(Tables(spark, data_dir).cost_params)


def annuitize_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.annuitize_investments(Tables(spark, data_dir).cost_params)


def cluster_peak_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    st = t.building_stock
    return air.cluster_peak_sizing(
        t.building_loads, load_ops.match_building_cluster(t.building_loads, st),
        stock.stock_projection(st), st.select("site", "station").distinct(), t.weather_hours)


def nearest_catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.nearest_catalog_size(cluster_peak_sizing(spark, data_dir))


def air_heat_pump_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.size_cost_parameters(add_catalog_surcharge(spark, data_dir), forecast_cost_curves(spark, data_dir),
                                    carry_forward_parameters(spark, data_dir))


def attach_size_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    sizing = cluster_peak_sizing(spark, data_dir)
    return air.attach_size_costs(air.nearest_catalog_size(sizing), sizing, air_heat_pump_prices(spark, data_dir))


def catalog_capacity_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.catalog_capacity_costs(catalog_parameters(spark, data_dir))


def solar_thermal_capacity_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.solar_thermal_capacity_cost(catalog_parameters(spark, data_dir), Tables(spark, data_dir).building_stock)


def fill_component_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.fill_component_names(Tables(spark, data_dir).scalar_params)


def weighted_mean_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.weighted_mean_cost(attach_size_costs(spark, data_dir))


def air_heat_pump_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_mean_cost(spark, data_dir)


def run_catalog_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Parameter table sorted by name, var_name and year; costs, duplicate candidates and dropped rows beside it."""
    raw = Tables(spark, data_dir).tech_catalog
    params = catalog.catalog_parameters(raw).orderBy("name", "var_name", "scenario")
    return {
        "parameters": write_partitioned(params.coalesce(1), f"{out_dir}/catalog_parameters", []),
        "costs": write_partitioned(costs.catalog_capacity_costs(params), f"{out_dir}/catalog_capacity_costs", []),
        "candidates": write_partitioned(catalog.catalog_candidates(raw), f"{out_dir}/catalog_candidates", []),
        "dropped": write_partitioned(catalog.dropped_catalog_rows(raw), f"{out_dir}/catalog_dropped_rows", []),
    }


def run_capacity_cost_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """One annualised cost table per site."""
    return {"costs": write_partitioned(annual_capacity_costs(spark, data_dir), f"{out_dir}/capacity_costs", ["site"])}


def run_air_heat_pump_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Mean cost per site and scenario, the per-cluster sizing beside it, and clusters left out."""
    t = Tables(spark, data_dir)
    st = t.building_stock
    clusters = load_ops.match_building_cluster(t.building_loads, st)
    sizing = air.cluster_peak_sizing(t.building_loads, clusters, stock.stock_projection(st),
                                     st.select("site", "station").distinct(), t.weather_hours).cache()
    try:
        priced = air.attach_size_costs(air.nearest_catalog_size(sizing), sizing, air_heat_pump_prices(spark, data_dir))
        dropped = air.dropped_clusters(t.building_loads, clusters, sizing, priced)
        return {
            "costs": write_partitioned(air.weighted_mean_cost(priced), f"{out_dir}/air_heat_pump_costs", []),
            "sizing": write_partitioned(sizing, f"{out_dir}/air_heat_pump_sizing", ["site"]),
            "dropped": write_partitioned(dropped, f"{out_dir}/air_heat_pump_dropped", []),
        }
    finally:
        sizing.unpersist()
