"""Storage need, electrified peak load and specific heat against plain recounts on small made-up rows."""

from __future__ import annotations

import json
import random
from datetime import datetime
from statistics import median

import pytest

from districtflow.operators.benchmarks import grouped_median, specific_heat_benchmark
from districtflow.operators.demand import electrified_peak_load
from districtflow.operators.waste_heat import heat_storage_need
from districtflow.plans import assembly, demand, waste_heat

HOURS = "site string, scenario string, hour_idx int, d double, p double"


def covered_with(store, hours):
    content = covered = 0.0
    for d, p in hours:
        covered += min(d, p)
        drawn = min(content, max(0.0, d - p))
        covered += drawn
        content = min(store, content - drawn + max(0.0, p - d))
    return covered


def test_storage_is_the_smallest_that_covers_most(spark):
    draw = random.Random(4)
    years = {"example": [(10, 40), (20, 5)], "no heat": [(5, 0), (7, 0)], "no demand": [(0, 3), (0, 0)], "late heat": [(9, 1), (2, 30)], "gap": [(1, 9), None, (6, 0)]}
    years |= {f"random {i}": [(draw.randint(0, 30), draw.randint(0, 30)) for _ in range(draw.randint(1, 40))] for i in range(40)}
    rows = [("s", name, i, *map(float, hour)) if hour else ("s", name, i, None, None) for name, year in years.items() for i, hour in enumerate(year)]
    found = {r["scenario"]: r for r in heat_storage_need(spark.createDataFrame(rows, HOURS)).collect()}
    for name, year in years.items():
        hours = [hour for hour in year if hour]
        most, demand_sum = covered_with(float("inf"), hours), sum(d for d, _ in hours)
        smallest = next(size for size in range(10_000) if covered_with(size, hours) == most)
        row = found[name]
        assert (row["direct_mwh"], row["covered_mwh"], row["storage_mwh"]) == pytest.approx((covered_with(0, hours) / 1000, most / 1000, smallest / 1000)), name
        assert row["coverage"] == (pytest.approx(most / demand_sum) if demand_sum else None)


def test_peak_load_with_air_heat_pumps(spark):
    series = {"electricity-residential": [6.0, 20.0, 50.0, 1.0], "mobility-non_residential": [4.0, 0.0, 0.0, None], "heat_decentral-residential": [30.0, 4.0, 9.0, 1.0],
              "cool-residential": [None, 99.0, 99.0, 99.0]}
    rows = [("s", scenario, name, i, kwh) for scenario in ("a", "b", "c") for name, values in series.items() for i, kwh in enumerate(values)]
    cops = [("s", "a", 0, 2.0), ("s", "a", 1, 4.0), ("s", "a", 2, 0.0), ("s", "a", 3, 3.0), ("s", "b", 0, None)]
    found = electrified_peak_load(spark.createDataFrame(rows, "site string, scenario string, name string, hour_idx int, kwh double"),
                                  spark.createDataFrame(cops, "site string, scenario string, hour_idx int, value double"))
    assert sorted(tuple(r) for r in found.collect()) == [("s", "a", 20.0, 25.0, 0, 0.03, 0.016, 2), ("s", "b", None, None, None, 0.0, 0.0, 4)]


def test_median_of_large_and_tied_groups(spark):
    draw = random.Random(5)
    groups = {"one": [3.0], "two": [1.0, 4.0], "ties": [2.0] * 700 + [5.0] * 700, "many": [draw.random() for _ in range(3001)], "even": [draw.gauss(0, 9) for _ in range(2000)]}
    rows = [(key, x) for key, values in groups.items() for x in values] + [(None, 1.0), ("one", None), ("none", None)]
    found = {r["key"]: (r["n"], r["median"]) for r in grouped_median(spark.createDataFrame(rows, "key string, x double"), "key", "x").collect()}
    assert found == {key: (len(values), pytest.approx(median(values))) for key, values in groups.items()}


def test_specific_heat_of_each_building(spark):
    old, new = datetime(2024, 1, 1), datetime(2024, 2, 1)
    documents = {"a": {"cluster": "EFH", "floorArea": 10}, "b": {"cluster": "EFH", "floorArea": 2.5}, "c": {"cluster": "EFH", "floorArea": "10"},
                 "d": {"cluster": 7, "floorArea": 10}, "e": {"cluster": "EFH", "floorArea": 0}}
    sidecars = [("s", "f", name, json.dumps(document)) for name, document in documents.items()]
    sidecars += [("s", "f", "broken", '{"cluster": "EFH", "floorArea": 1'), ("s", "f", "no file", "{}"), ("s", "f", "null", '{"cluster": "EFH", "floorArea": 4}')]
    loads = [("s", "f", name, 0, 15.0, 5.0, new) for name in [*documents, "broken", "no sidecar"]] + [
        ("s", "f", "a", 0, 15.0, 5.0, new), ("s", "f", "a", 0, 900.0, 0.0, old), ("s", "f", "a", 8760, 900.0, 0.0, new), ("s", "f", "a", 1, None, 10.0, new),
        ("s", "f", "null", 0, None, None, new)]
    found = specific_heat_benchmark(spark.createDataFrame(loads, "site string, folder string, building string, row_pos int, space_heat double, dhw double, delivered_at timestamp"),
                                    spark.createDataFrame(sidecars, "site string, folder string, building string, sidecar_json string"))
    assert {r["building"]: tuple(r)[3:] for r in found.collect()} == {
        "a": ("EFH", 10.0, 30.0, 3.0, 2, 5.5, 3 / 5.5), "b": ("EFH", 2.5, 20.0, 8.0, 2, 5.5, 8 / 5.5), "c": ("EFH", None, 20.0, None, 2, 5.5, None),
        "d": (None, 10.0, 20.0, 2.0, 0, None, None), "e": ("EFH", 0.0, 20.0, None, 2, 5.5, None), "broken": (None, None, 20.0, None, 0, None, None),
        "null": ("EFH", 4.0, None, None, 2, 5.5, None)}


def test_jobs_on_given_tables(spark, odd):
    coverage = {(r["site"], r["scenario"]): r["covered_mwh"] for r in waste_heat.waste_heat_coverage(spark, odd).collect()}
    storage = waste_heat.heat_storage_need(spark, odd).collect()
    assert {(r["site"], r["scenario"]): pytest.approx(r["direct_mwh"]) for r in storage} == coverage
    assert all(r["covered_mwh"] >= r["direct_mwh"] and r["storage_mwh"] >= 0 for r in storage)
    peaks = assembly.electrified_peak_load(spark, odd).collect()
    assert peaks and len({(r["site"], r["scenario"]) for r in peaks}) == len(peaks)
    files = demand.specific_heat_benchmark(spark, odd)
    assert files.count() == files.select("site", "folder", "building").distinct().count() == demand.sidecar_pairing(spark, odd).where("has_loads AND has_sidecar").count()


def test_storage_searches_no_shrinking_frame(spark):
    """The rest of the year is read backwards, so the work of a year grows with its hours, not with their square."""
    need = heat_storage_need(spark.createDataFrame([], HOURS))
    assert "unboundedfollowing" not in need._jdf.queryExecution().executedPlan().toString()
