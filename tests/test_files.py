"""Text readers: round trips through files written by Spark from the raw tables, and small odd files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from districtflow.sources.exports import read_catalog_export
from districtflow.sources.files import read_delimited, read_orientation_matrix, read_positional_series


def _weather(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/weather_hours.parquet")


def _write_series(df, path, order):
    (df.select("station", "weather_file", "row_pos", *order)
     .repartition("station", "weather_file").sortWithinPartitions("row_pos")
     .drop("row_pos").write.partitionBy("station", "weather_file")
     .options(header=True, sep=";").csv(path))


def test_positional_series_round_trip_with_columns_by_name(spark, sf0001, tmp_path):
    weather = _weather(spark, sf0001)
    stations = sorted(r.station for r in weather.select("station").distinct().collect())
    first, rest = stations[:1], stations[1:]
    # Two column orders in one folder: every file is read by its own header.
    _write_series(weather.filter(F.col("station").isin(first)), str(tmp_path / "a"), ["wind_ms", "temp_c", "ghi"])
    _write_series(weather.filter(F.col("station").isin(rest)), str(tmp_path / "b"), ["ghi", "wind_ms", "temp_c"])
    got = read_positional_series(spark, str(tmp_path), {"ghi": "double", "temp_c": "double", "wind_ms": "double"})
    keyed = got.select(
        F.regexp_extract("file", r"station=([^/]+)/", 1).alias("station"),
        F.regexp_extract("file", r"weather_file=([^/]+)/", 1).alias("weather_file"),
        F.col("hour_idx").alias("row_pos"), "ghi", "temp_c", "wind_ms")
    expected = weather.select("station", "weather_file", "row_pos", "ghi", "temp_c", "wind_ms")
    assert keyed.count() == expected.count()
    diff = keyed.exceptAll(expected).count() + expected.exceptAll(keyed).count()
    assert diff == 0


def test_positional_series_skips_preamble_and_misses_absent_columns(spark, tmp_path):
    # Made-up export with two preamble lines, Windows line ends and an empty value.
    (tmp_path / "s.csv").write_text("source: test\nunits: kW\r\ntime;value\r\nx;1.5\r\ny;\r\nz;2,5\r\n",
                                    encoding="utf-8")
    got = read_positional_series(spark, str(tmp_path / "s.csv"), {"value": "double", "other": "double"},
                                 skip_lines=2)
    rows = sorted((r.hour_idx, r.value, r.other) for r in got.collect())
    assert rows == [(0, 1.5, None), (1, None, None), (2, None, None)]
    with pytest.raises(Exception, match="column other is missing in .*s.csv"):
        read_positional_series(spark, str(tmp_path / "s.csv"), {"value": "double", "other": "double"}, skip_lines=2, required=True).collect()


def test_delimited_selects_by_name_and_rejects_reordered_files(spark, sf0001, tmp_path):
    params = spark.read.parquet(f"{sf0001}/cost_params.parquet")
    out = str(tmp_path / "params")
    params.select("var_value", "var_name", "site", "row_id").coalesce(1).write.options(header=True).csv(out)
    got = read_delimited(spark, out, {"row_id": "bigint", "site": "string", "var_name": "string",
                                      "var_value": "double"})
    expected = params.select("row_id", "site", "var_name", "var_value")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    with pytest.raises(ValueError):
        read_delimited(spark, out, {"no_such_column": "string"})
    params.select("site", "var_value", "var_name", "row_id").coalesce(1).write.options(header=True) \
        .mode("append").csv(out)
    with pytest.raises(Exception):
        read_delimited(spark, out, {"row_id": "bigint", "site": "string"}).collect()


def test_orientation_matrix(spark, tmp_path):
    # Made-up matrix: two orientation columns, three hours, one unreadable value.
    (tmp_path / "pv.csv").write_text(
        "tilt,30,90\nazimuth,180,270\n2035-01-01 00:00:00,0.0,0.1\n2035-01-01 01:00:00,0.25,n/a\n"
        "2035-01-01 02:00:00,0.5,0.75\n", encoding="utf-8")
    got = read_orientation_matrix(spark, str(tmp_path / "pv.csv"))
    rows = sorted((r.hour_idx, r.tilt, r.azimuth, r.value, str(r.ts)) for r in got.collect())
    assert rows[:2] == [(0, 30, 180, 0.0, "2035-01-01 00:00:00"), (0, 90, 270, 0.1, "2035-01-01 00:00:00")]
    assert (1, 90, 270, None, "2035-01-01 01:00:00") in rows
    assert len(rows) == 6


def test_catalog_export_keeps_text_as_written(spark, tmp_path):
    # Made-up records: other column order, a further column, quoted text with a separator, a quote and line breaks.
    (tmp_path / "c.csv").write_bytes(('Wert;Jahr;Extra;Technologie;Dimensionierung;Dimensionierungseinheit;Parameter\n'
                                      ' 1.234,5 ;2025;x;Wärmepumpe;;MWth;"a;b ""c""\r\nd"\n"";2030;;;0,3;;\n').encode("latin-1"))
    rows = [tuple(r) for r in read_catalog_export(spark, str(tmp_path / "c.csv")).collect()]
    assert rows == [(0, "Wärmepumpe", None, "MWth", "2025", 'a;b "c"\r\nd', " 1.234,5 "), (1, None, "0,3", None, "2030", None, None)]
    (tmp_path / "d.csv").write_text("Wert;Jahr\n1;2\n")
    with pytest.raises(ValueError, match="Technologie"):
        read_catalog_export(spark, str(tmp_path / "d.csv"))
