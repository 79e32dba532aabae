"""Annual totals grid: every scenario of a site gets every series name seen in that site."""

from __future__ import annotations

from districtflow.operators.demand import site_series_grid


def test_missing_series_get_zero_and_sites_stay_apart(spark):
    totals = spark.createDataFrame(
        [("s1", "a", "x", 1.0), ("s1", "a", "y", 2.0), ("s1", "b", "x", 3.0),
         ("s1", "b", None, 4.0), ("s2", "c", "z", None)],
        "site string, scenario string, name string, amount double")
    got = {(r.site, r.scenario, r.name): r.amount for r in site_series_grid(totals).collect()}
    assert got == {
        ("s1", "a", "x-demand"): 1.0, ("s1", "a", "y-demand"): 2.0, ("s1", "a", None): 0.0,
        ("s1", "b", "x-demand"): 3.0, ("s1", "b", "y-demand"): 0.0, ("s1", "b", None): 4.0,
        ("s2", "c", "z-demand"): 0.0,
    }
