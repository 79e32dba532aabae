"""Hourly rows are moved as few times as the jobs need, and the results are those of a plain recount."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from districtflow.operators import demand, loads as load_ops, waste_heat

FIRST, LAST = datetime(2024, 1, 1), datetime(2024, 2, 1)
FILES = [("2035_mean_rcp60_central", "a", "residential", FIRST, 5.0), ("2035_mean_rcp60_central", "a", "residential", LAST, 1.0),
         ("2035_mean_rcp60_decentral", "b", "residential", LAST, 2.0), ("2035_mean_rcp60_central", "c", "office", LAST, 4.0)]


@pytest.fixture
def tables(spark):
    """Two deliveries of one file, of which the later counts, repeated rows, and a file without a sidecar."""
    files = spark.createDataFrame([("s", *file) for file in [*FILES, ("2035_mean_rcp60_central", "d", None, LAST, 9.0)]],
                                  "site string, folder string, building string, kind string, delivered_at timestamp, load double")
    measures = [F.col("load").alias(m) for m in load_ops.MEASURES]
    rows = files.select("site", "folder", "building", F.explode(F.sequence(F.lit(0), F.lit(8759))).alias("row_pos"), *measures, "delivered_at")
    sidecars = files.where("kind IS NOT NULL").select("site", "folder", "building", F.to_json(F.struct(F.col("kind").alias("buildingType"))).alias("sidecar_json")).distinct()
    return rows.unionByName(rows.where("row_pos < 100")), sidecars


def exchanges(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\([^\n]*", df._jdf.queryExecution().executedPlan().toString())


def test_demand_profiles_move_hours_once(tables):
    profiles = demand.demand_profiles(*tables)
    moves = exchanges(profiles)
    assert len([m for m in moves if "sidecar" not in m and "REPARTITION" in m]) == 1 and not any("hour_idx" in m for m in moves)
    found = {r["name"]: (r["n"], r["low"], r["high"], r["share"]) for r in profiles.groupBy("name").agg(
        F.count("*").alias("n"), F.min("kwh").alias("low"), F.max("kwh").alias("high"), F.sum("share").alias("share")).collect()}
    expected = {"electricity-residential": 3, "mobility-residential": 3, "cool-residential": 6, "heat_central-residential": 2, "heat_decentral-residential": 4,
                "electricity-non_residential": 4, "mobility-non_residential": 4, "cool-non_residential": 8, "heat_central-non_residential": 8}
    assert found == {name: (8760, kwh, kwh, pytest.approx(1)) for name, kwh in expected.items()}


def test_loads_that_a_job_does_not_need_are_not_moved(tables):
    """Waste heat follows heat and cooling, so other loads stay behind; the series that are left are the same."""
    some = demand.demand_profiles(*tables, beside_heat=("cool",))
    plan = some._jdf.queryExecution().optimizedPlan().toString()
    assert "space_cool" in plan and "plug_loads" not in plan and "emob" not in plan
    wanted = demand.demand_profiles(*tables).filter("name LIKE 'cool%' OR name LIKE 'heat%'")
    assert some.count() == wanted.count() and some.exceptAll(wanted).isEmpty()


def test_more_rows_get_more_tasks(tables, monkeypatch):
    monkeypatch.setattr(load_ops, "ROWS_PER_TASK", 1000, raising=False)
    n_tasks = re.search(r"hashpartitioning\(site#\d+, scenario#\d+, (\d+)\)", exchanges(demand.hourly_demand(*tables))[0])
    assert int(n_tasks[1]) >= tables[0].count() / 1000


def test_a_task_sorts_a_tenth_of_a_million_rows(spark):
    """The sorts and sums of one task fit into memory side by side with those of the others."""
    assert load_ops._n_tasks(spark.range(10_000_000)) >= 100


def test_delivery_history_moves_rows_once(tables):
    history = load_ops.delivery_history(tables[0])
    assert len(exchanges(history)) == 1
    assert {(r["building"], r["delivery_no"], r["n_rows"], r["n_added"], r["n_changed"]) for r in history.collect()} == {
        ("a", 1, 8760, 8760, 0), ("a", 2, 8760, 0, 8760), ("b", 1, 8760, 8760, 0), ("c", 1, 8760, 8760, 0), ("d", 1, 8760, 8760, 0)}


def test_file_checks_keep_no_table_of_all_rows(tables):
    checks = load_ops.load_file_checks(*tables)
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)", checks._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("row_pos" in key or "plug_loads" in key for key in keys)
    assert {(r["building"], r["n_rows"], r["n_hours"], r["n_deliveries"], r["ok"]) for r in checks.collect()} == {
        ("a", 8760, 8760, 2, True), ("b", 8760, 8760, 1, True), ("c", 8760, 8760, 1, True), ("d", 8760, 8760, 1, False)}


def test_levels_are_scaled_before_they_meet_the_hours(spark):
    sources = spark.createDataFrame([(1, "s", "Halle", "60 - 90 °C", 500.0, 24.0, "Ja", [1.0] * 12), (2, "s", "RLT", None, 70.0, 4.0, "Nein", [2.0] * 12)],
                                    "source_id long, site string, name string, temp_range string, annual_kwh double, hours_per_day double, weekend string, monthly_kw array<double>")
    targets = spark.createDataFrame([("s", key, 1.0, 2.0, 3.0) for key in ("ht", "mt", "nt", "office")], "site string, source_key string, mwh_2025 double, mwh_2035 double, mwh_2050 double")
    shapes = spark.range(8760).select(F.lit("s").alias("site"), F.lit("2035_mean_rcp60").alias("scenario"), F.explode(F.array(F.lit("heat"), F.lit("cool"))).alias("shape"),
                                      F.col("id").cast("int").alias("hour_idx"), F.lit(1 / 8760).alias("share"))
    rescaled = waste_heat.rescale_to_targets(sources, shapes, targets)
    assert not any("hour_idx" in move for move in exchanges(rescaled))
    assert not any("scenario" in move for move in exchanges(rescaled))  # a month's hours stay in their row
    found = {r["name"].split("-")[0]: (r["n"], r["n_filled"], r["total"]) for r in rescaled.groupBy("name").agg(
        F.count("*").alias("n"), F.count("kwh").alias("n_filled"), F.sum("kwh").alias("total")).collect()}
    assert found == {"heatpump_ht": (8760, 0, None), **{f"heatpump_{key}": (8760, 8760, pytest.approx(2000)) for key in ("mt", "nt", "office")}}


def test_current_rows_have_one_zero(spark):
    rows = [("s", "f", "a", 0, zero, FIRST) for zero in (0.0, -0.0)]
    current = load_ops.current_versions(spark.createDataFrame(rows, "site string, folder string, building string, row_pos int, emob double, delivered_at timestamp"))
    assert [str(r["emob"]) for r in current.collect()] == ["0.0"]


def test_annual_totals_need_no_site_in_one_task(tables):
    """Files are summed where each of them lies, however many a site and scenario have."""
    totals = demand.annual_demand_totals(*tables)
    moves = [m for m in exchanges(totals) if "REPARTITION" in m]
    assert len(moves) == 1 and re.search(r"hashpartitioning\(site#\d+, folder#\d+, building#\d+, ", moves[0])
    amounts = {r["name"]: r["amount"] for r in totals.collect()}
    assert amounts["electricity-residential-demand"] == 3 * 8760 and amounts["heat_central-non_residential-demand"] == 8 * 8760
