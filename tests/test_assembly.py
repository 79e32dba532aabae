"""The data package: elements, overlays, sequences, and a package that can be opened from its resource list."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from districtflow.plans import assembly as plans, demand, stock, waste_heat
from districtflow.operators.waste_heat import waste_heat_coverage


def test_package_parameters_carry_all_demand(spark, sf0001):
    elements = plans.package_elements(spark, sf0001).toPandas()
    assert not elements.duplicated(["site", "scenario", "name", "attribute"]).any() and elements.value.notna().all()
    amounts = elements[elements.attribute == "amount"].set_index(["site", "scenario", "name"]).value
    totals = demand.annual_demand_totals(spark, sf0001).toPandas().set_index(["site", "scenario", "name"]).amount
    assert len(amounts) == len(totals) and (amounts.sort_index() - totals.sort_index()).abs().max() < 1e-6
    assert {"catalogue", "catalogue_cost", "solar_cost", "demand", "capacity"} <= set(elements.layer)


def test_heat_pump_sequences_have_ten_series_of_a_year(spark, sf0001):
    found = plans.heatpump_sequences(spark, sf0001)
    counts = found.groupBy("site", "scenario").agg(F.count("*").alias("n"), F.count_distinct("name").alias("names")).collect()
    assert counts and {(r["n"], r["names"]) for r in counts} == {(87600, 10)}
    gauges = {r["site"] for r in spark.read.parquet(f"{sf0001}/site_gauges.parquet").filter("gauge IS NOT NULL").collect()}
    canal = found.filter("name = 'heatpump_canal-efficiency'").groupBy("site").agg(F.count("value").alias("n")).collect()
    assert all(r["n"] == 0 for r in canal if r["site"] not in gauges)


def test_sites_meet_the_year_of_their_gauge_as_one_row(spark, sf0001):
    plan = plans.heatpump_sequences(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(site" not in "\n".join(line for line in plan.splitlines() if "hour_idx" in line)


def test_weather_series_of_all_sites_are_not_moved_for_their_scenario(spark, sf0001):
    plan = plans.volatile_sequences(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(site#\d+, weather_file#\d+", plan)


def test_volatile_sequences_use_dated_files_of_the_first_station(spark):
    stock_rows = spark.createDataFrame([("s", "w2"), ("s", "w1")], "site string, station string")
    weather_rows = spark.createDataFrame([(s, f) for s in ("w1", "w2") for f in ("try_mean_rcp85.p2.csv", "try_ref.csv", "try_a.b.p1.csv", "try_low.p1.csv")],
                                         "station string, weather_file string")

    class Given:
        building_stock, weather_hours = stock_rows, weather_rows

    assert {(r.site, r.station, r.weather_file, r.scenario) for r in plans._site_scenarios(Given).collect()} == {
        ("s", "w1", "try_mean_rcp85.p2.csv", "2035_mean_rcp85"), ("s", "w1", "try_low.p1.csv", "statusquo_low")}


def test_waste_heat_coverage(spark):
    def rows(scenario, name, values):
        return [("s", scenario, name, hour, value) for hour, value in enumerate(values)]

    schema = "site string, scenario string, name string, hour_idx int, kwh double"
    profiles = spark.createDataFrame(rows("a", "heat_central-residential", [10.0, 20.0, None]) + rows("b", "heat_central-residential", [0.0])
                                     + rows("c", "cool-residential", [5.0]), schema)
    potentials = spark.createDataFrame(rows("a", "heatpump_mt", [15.0, 2.0, 9.0]) + rows("a", "heatpump_nt", [None, 3.0, 9.0]), schema)
    found = {r.scenario: tuple(r)[2:] for r in waste_heat_coverage(profiles, potentials).collect()}
    assert found == {"a": pytest.approx((0.03, 0.02, 0.015, 0.5, 15.0, 1)), "b": (0.0, 0.0, 0.0, None, 0.0, 0)}


def test_simulation_gaps(spark):
    specs = spark.createDataFrame([("s", "f", "Büro_existing", 5.0), ("s", "f", "Büro_new", 6.0), ("s", "f", "Haus", 7.0)],
                                  "site string, scenario_name string, building string, floor_area double")
    files = spark.createDataFrame([("s", "f", b) for b in ("Büro_1", "Büro_2", "Haus_1", "Haus_1", "other")], "site string, folder string, building string")
    matched = spark.createDataFrame([("s", "f", "Büro_1", "Büro", False), ("s", "f", "Büro_2", "Büro", False), ("s", "f", "Haus_1", "Haus", False)],
                                    "site string, folder string, building string, cluster string, is_new boolean")
    growth = spark.createDataFrame([("Büro", "Gewerbe"), ("Haus", "Wohnen")], "cluster string, sector string")
    found = {r.building: (r.floor_area, r.n_files, r.status) for r in stock.ops.simulation_gaps(specs, files, matched, growth).collect()}
    assert found == {"Büro_existing": (5.0, 2, "ok"), "Büro_new": (6.0, 0, "missing"), "Haus": (7.0, 1, "ok"), "other": (None, 1, "unplanned")}


def test_coverage_and_gap_jobs_run_on_whole_tables(spark, sf0001):
    covered = waste_heat.waste_heat_coverage(spark, sf0001).toPandas()
    assert len(covered) and (covered.covered_mwh <= covered[["demand_mwh", "potential_mwh"]].min(axis=1) + 1e-9).all()
    gaps = stock.simulation_gaps(spark, sf0001).groupBy("status").count().collect()
    assert {r["status"] for r in gaps} <= {"ok", "missing", "unplanned"} and gaps
