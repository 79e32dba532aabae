"""Small cases for how raw inputs are read, with expected values written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from districtflow.operators import loads

READINGS = "gauge string, metric string, datum string, value_text string, received_at timestamp_ntz"
LOADS = ("site string, folder string, building string, row_pos int, plug_loads double, emob double, space_heat double, "
         "dhw double, space_cool double, process_cool double, delivered_at timestamp_ntz")


@pytest.mark.parametrize("text, ok, building_type", [
    ('{"buildingType": "residential"}', True, "residential"), (' {"a": {"b": [1, 2]}} \n', True, None), ("{}", True, None),
    ('{"a": 1} {"b": 2}', False, None), ('{"a": 1}, {"b": 2}', False, None), ("{'buildingType': 'residential'}", False, None),
    ('{"a": 1', False, None), ("[{}]", False, None), ('"text"', False, None), ("", False, None), (None, False, None)])
def test_sidecars_are_one_strict_object(spark, text, ok, building_type):
    row = loads.sidecar_info(spark.createDataFrame([("s", "f", "b", text)], "site string, folder string, building string, sidecar_json string")).first()
    assert (row["parse_ok"], row["building_type"]) == (ok, building_type)


def test_quarantine_holds_the_current_rows_of_failing_files(spark):
    def rows(building, hours, day=1):
        return [("s", "2035_mean_rcp85_central", building, h, 1.0, None, -1.0, 0.0, 0.0, 0.0, dt.datetime(2025, 1, day)) for h in hours]

    table = spark.createDataFrame(rows("whole", range(8760)) + rows("long", range(8761)) + rows("short", [0, 1], 2) + rows("short", [0, 1, 2])
                                  + rows("alone", range(8760)), LOADS)
    sidecars = spark.createDataFrame([("s", "2035_mean_rcp85_central", b, "{}") for b in ("whole", "long", "short")],
                                     "site string, folder string, building string, sidecar_json string")
    found = loads.load_quarantine(table, sidecars).groupBy("building", "reasons").count().collect()
    assert {(r["building"], r["reasons"], r["count"]) for r in found} == {
        ("long", "extra_rows", 8761), ("short", "missing_hours", 2), ("alone", "missing_sidecar", 8760)}
