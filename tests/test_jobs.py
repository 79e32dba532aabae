"""Every write job: what it wrote can be read back and holds the rows of its query."""

from __future__ import annotations

import os

import pytest

from districtflow.plans import costs, demand, heat_pumps, renewables, stock, waste_heat

# Job, its main output, and the query with the same rows.
JOBS = [
    (demand.run_demand_job, "profiles", demand.demand_profiles),
    (stock.run_stock_job, "stock_projection", stock.stock_projection),
    (heat_pumps.run_gauge_job, "readings", heat_pumps.parse_gauge_readings),
    (heat_pumps.run_capacity_job, "capacities", heat_pumps.heat_pump_capacities),
    (costs.run_catalog_job, "parameters", costs.catalog_parameters),
    (costs.run_capacity_cost_job, "costs", costs.annual_capacity_costs),
    (costs.run_air_heat_pump_job, "costs", costs.air_heat_pump_costs),
    (renewables.run_weather_check_job, "report", renewables.weather_quality_check),
    (renewables.run_solar_thermal_job, "yield", renewables.solar_thermal_yield),
    (renewables.run_pv_job, "feedin", renewables.pv_feedin),
    (renewables.run_wind_job, "feedin", renewables.wind_feedin),
]


@pytest.mark.parametrize("job, output, query", JOBS, ids=[job.__name__ for job, _, _ in JOBS])
def test_main_table_holds_the_rows_of_the_query(spark, sf0001, tmp_path, job, output, query):
    paths = job(spark, sf0001, str(tmp_path))
    written, expected = spark.read.parquet(paths[output]), query(spark, sf0001)
    assert set(written.columns) == set(expected.columns)
    assert written.count() == expected.count()
    assert all(os.path.isdir(path) for path in paths.values())


def test_wide_tables_have_one_row_per_hour(spark, sf0001, tmp_path):
    cops = spark.read.parquet(heat_pumps.run_cop_job(spark, sf0001, str(tmp_path))["cops"])
    assert {r["count"] for r in cops.groupBy("gauge", "year").count().collect()} == {8760} and len(cops.columns) == 3 + 1 + 6
    heat = spark.read.parquet(waste_heat.run_waste_heat_job(spark, sf0001, str(tmp_path))["sequences"])
    assert {r["count"] for r in heat.groupBy("site", "scenario").count().collect()} == {8760}


def test_building_specifications_are_one_document_per_site_and_scenario(spark, sf0001, tmp_path):
    documents = spark.read.json(stock.run_building_specs_job(spark, sf0001, str(tmp_path))["building_specs"])
    assert documents.count() == stock.building_specs(spark, sf0001).select("site", "scenario_name").distinct().count()
