"""Waste-heat spreading checked against a literal per-source, per-hour computation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from districtflow.operators import waste_heat as wh
from districtflow.plans import waste_heat as plans


def _brute_force(sources: pd.DataFrame, shapes: pd.DataFrame) -> dict:
    """Direct reading of the rules: basis per month, three fallback tiers."""
    out = {}
    for _, s in sources.iterrows():
        level = "HT" if s.temp_range in (">=110 °C", "90 - 110 °C") else ("MT" if s.temp_range == "60 - 90 °C" else "NT")
        shape = "cool" if level == "NT" else "heat"
        start, end = 0, 24
        for key, a, b in wh.OPERATING_RULES:
            if key in s["name"]:
                start, end = a, b
                break
        vals = list(s.monthly_kw)
        total = None if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals) else sum(vals)
        for (site, scenario), g in shapes[(shapes["site"] == s.site) & (shapes["shape"] == shape)].groupby(["site", "scenario"]):
            horizon = scenario.split("_")[0]
            year = 2025 if horizon == "statusquo" else int(horizon)
            g = g.sort_values("hour_idx")
            ts = pd.Timestamp(year=year, month=1, day=1) + pd.to_timedelta(g.hour_idx.values, unit="h")
            v = g.share.fillna(0.0).values
            factor = min(s.hours_per_day / max(end - start, 1), 1.0)
            hours = ts.hour.values
            inside = (hours >= start) & (hours < end)
            if s.weekend == "Nein":
                inside &= ts.weekday.values < 5
            avail = np.where(inside, factor, 0.0)
            months = ts.month.values
            for m in range(1, 13):
                sel = months == m
                b1, b2 = v[sel] * avail[sel], v[sel]
                if b1.sum() != 0:
                    frac = b1 / b1.sum()
                elif b2.sum() != 0:
                    frac = b2 / b2.sum()
                else:
                    frac = np.full(sel.sum(), 1.0 / sel.sum())
                if total is None or s.annual_kwh is None or (isinstance(s.annual_kwh, float) and math.isnan(s.annual_kwh)):
                    w = None
                else:
                    w = 1.0 / 12 if total == 0 else vals[m - 1] / total
                for h, f in zip(g.hour_idx.values[sel], frac):
                    out[(site, scenario, s.source_id, int(h))] = None if w is None else s.annual_kwh * w * f
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_disaggregate_matches_brute_force(spark, folder):
    import os

    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    shapes = plans.base_shapes(spark, data_dir).cache()
    sources = spark.read.parquet(f"{data_dir}/heat_sources.parquet")
    got = wh.disaggregate_annual(sources, shapes).toPandas()
    expected = _brute_force(sources.toPandas(), shapes.toPandas())
    assert len(got) == len(expected)
    for row in got.itertuples(index=False):
        exp = expected[(row.site, row.scenario, row.source_id, row.hour_idx)]
        if exp is None:
            assert row.kwh is None or math.isnan(row.kwh)
        else:
            assert math.isclose(row.kwh, exp, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_level_hours_equal_sum_of_sources(spark, folder):
    import os

    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    shapes = plans.base_shapes(spark, data_dir).cache()
    sources = spark.read.parquet(f"{data_dir}/heat_sources.parquet")
    levels = wh.classify_heat_sources(sources).select("source_id", "level")
    direct = (wh.disaggregate_annual(sources, shapes).join(levels, "source_id")
              .groupBy("site", "scenario", "level", "hour_idx")
              .agg(F.when(F.count_if(F.col("kwh").isNull()) > 0, None).otherwise(F.sum("kwh")).alias("a")))
    fast = wh.level_hours(sources, shapes)
    both = direct.join(fast, ["site", "scenario", "level", "hour_idx"], "full_outer").toPandas()
    assert both.a.isna().sum() == both.level_kwh.isna().sum()
    ok = both.dropna()
    assert np.allclose(ok.a, ok.level_kwh, rtol=1e-9, atol=1e-9)


def test_rescaled_series_meet_their_targets(spark, sf001):
    out = plans.rescale_to_targets(spark, sf001)
    totals = out.groupBy("site", "scenario", "name").agg(F.sum("kwh").alias("total"), F.count("kwh").alias("n"))
    targets = spark.read.parquet(f"{sf001}/heat_targets.parquet").dropDuplicates(["site", "source_key"])
    key = F.regexp_extract("name", r"^heatpump_([a-z]+)-", 1)
    year = F.when(F.col("scenario").startswith("statusquo"), 2025).otherwise(F.split("scenario", "_")[0].cast("int"))
    joined = totals.withColumn("source_key", key).withColumn("year", year).join(targets, ["site", "source_key"])
    target = (F.when(F.col("year") == 2025, F.col("mwh_2025")).when(F.col("year") == 2035, F.col("mwh_2035"))
              .otherwise(F.col("mwh_2050")) * 1000)
    rows = joined.filter((F.col("n") == 8760) & (F.col("source_key") != "office")).select("total", target.alias("t")).collect()
    assert rows
    for r in rows:
        assert math.isclose(r.total, r.t, rel_tol=1e-9)


def test_spread_example_from_zero_months(spark):
    """8928 kWh with all-zero months and shape gives 1 kWh per January hour (744 hours)."""
    sources = spark.createDataFrame([(1, "s", "Halle", "60 - 90 °C", 8928.0, 24.0, "Ja", [0.0] * 12)],
                                    "source_id long, site string, name string, temp_range string, annual_kwh double, hours_per_day double, weekend string, monthly_kw array<double>")
    shapes = spark.range(8760).select(F.lit("s").alias("site"), F.lit("2035_mean_rcp60").alias("scenario"), F.lit("heat").alias("shape"),
                                      F.col("id").cast("int").alias("hour_idx"), F.lit(0.0).alias("share"))
    spread = wh.disaggregate_annual(sources, shapes).toPandas().set_index("hour_idx").kwh.sort_index()
    assert len(spread) == 8760 and math.isclose(spread.sum(), 8928)
    assert spread[:744].to_list() == pytest.approx([1.0] * 744) and spread[744] == pytest.approx(744 / 672)


def _even_shapes(spark):
    return spark.range(8760).select(F.lit("s").alias("site"), F.lit("2035_mean_rcp60").alias("scenario"), F.explode(F.array(F.lit("heat"), F.lit("cool"))).alias("shape"),
                                    F.col("id").cast("int").alias("hour_idx"), F.lit(1 / 8760).alias("share"))


def test_hours_are_copied_once_per_slice_of_sources(spark, monkeypatch):
    """Two sources need one copy of the hours; with a copy for each, the result is the same."""
    sources = spark.createDataFrame([(i, "s", "Halle", "60 - 90 °C", 12.0 * i, 24.0, "Nein", [1.0] * 12) for i in (1, 2)],
                                    "source_id long, site string, name string, temp_range string, annual_kwh double, hours_per_day double, weekend string, monthly_kw array<double>")

    def totals():
        spread = wh.disaggregate_annual(sources, _even_shapes(spark)).groupBy("source_id").agg(F.count("kwh").alias("n"), F.sum("kwh").alias("kwh"))
        return {r["source_id"]: (r["n"], pytest.approx(r["kwh"])) for r in spread.collect()}

    expected = {1: (8760, 12.0), 2: (8760, 24.0)}
    assert totals() == expected
    monkeypatch.setattr(wh, "SOURCES_PER_SLICE", 1)
    assert totals() == expected


def test_rescaling_reads_written_shapes(spark, sf0001):
    """The load files are not read again for the hours of shapes that were already computed."""
    files = plans.rescale_to_targets(spark, sf0001).inputFiles()
    assert files and not any("building_loads" in file for file in files)
    assert any("/hours-" in file for file in files)
