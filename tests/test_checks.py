"""Reference checks compared with set differences computed in pandas on the same tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from districtflow.operators.weather import PV_AZIMUTHS, PV_TILTS
from districtflow.plans.checks import reference_checks


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reference_checks_match_set_differences(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)

    def table(name):
        return pd.read_parquet(f"{data_dir}/{name}.parquet")

    got = {}
    for r in reference_checks(spark, data_dir).collect():
        got.setdefault(r.check, set()).add((r.site, r.item))
    loads = {tuple(x) for x in table("building_loads")[["site", "folder", "building"]].itertuples(index=False)}
    sidecars = {tuple(x) for x in table("building_sidecars")[["site", "folder", "building"]].itertuples(index=False)}
    assert got.get("sidecar_without_loads", set()) == {(s, f"{f}/{b}") for s, f, b in sidecars - loads}
    assert got.get("loads_without_sidecar", set()) == {(s, f"{f}/{b}") for s, f, b in loads - sidecars}
    known = {(t, a) for t in PV_TILTS for a in PV_AZIMUTHS}
    weights = table("pv_weights")
    expected = {(r.site, f"{r.technology}/{r.tilt}/{r.azimuth}") for r in weights.itertuples()
                if (r.tilt, r.azimuth) not in known}
    assert got.get("weight_without_orientation", set()) == expected
    assert got.get("cost_site_without_stock", set()) == {
        (s, s) for s in set(table("cost_params").site) - set(table("building_stock").site)}
    stations = set(table("weather_hours").station)
    stock = table("building_stock")
    assert got.get("station_without_weather", set()) == {
        (r.site, r.station) for r in stock.itertuples() if r.station not in stations}
