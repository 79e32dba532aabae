"""Streaming jobs: order-independent upserts, restarts, and hourly means equal to the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from districtflow.operators.loads import current_versions
from districtflow.session import fresh_subfolder, remove_subfolder
from districtflow.streaming import gauge_stream, loads_upsert
from districtflow.streaming.sources import read_stream

SCHEMA = ("site string, folder string, building string, row_pos int, plug_loads double, emob double, "
          "space_heat double, dhw double, space_cool double, process_cool double, delivered_at timestamp_ntz")


def _delivery(spark, folder, part, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "building_loads.parquet"))


def _row(building, pos, value, day):
    return ("s1", "2035_mean_rcp85_central", building, pos, value, None, -1.0, 0.0, 0.0, 0.0,
            dt.datetime(2025, 1, day))


def test_upsert_keeps_latest_delivery_whatever_the_order(spark):
    src = tempfile.mkdtemp(prefix="loads-src-")
    state = tempfile.mkdtemp(prefix="loads-state-")
    table, ckpt = f"{state}/table", f"{state}/ckpt"
    # Newer delivery first, then an older one that has an extra row position.
    _delivery(spark, src, 1, [_row("A_1", 0, 2.0, 5), _row("A_1", 1, 2.5, 5), _row("A_1", 1, 2.5, 5)])
    _delivery(spark, src, 2, [_row("A_1", 0, 1.0, 3), _row("A_1", 1, 1.5, 3), _row("A_1", 2, 1.7, 3),
                              _row("A_1 ", 0, 9.0, 1)])
    q = loads_upsert.run_loads_upsert(spark, read_stream(spark, src, "building_loads", 1), table, ckpt)
    q.awaitTermination()
    got = {(r.building, r.row_pos): r.plug_loads for r in loads_upsert.read_current(spark, table).collect()}
    assert got == {("A_1", 0): 2.0, ("A_1", 1): 2.5, ("A_1 ", 0): 9.0}

    # Restart from the checkpoint with one more (newest) delivery: only it is read.
    _delivery(spark, src, 3, [_row("A_1", 5, 3.0, 9)])
    q = loads_upsert.run_loads_upsert(spark, read_stream(spark, src, "building_loads", 1), table, ckpt)
    q.awaitTermination()
    got = {(r.building, r.row_pos): r.plug_loads for r in loads_upsert.read_current(spark, table).collect()}
    assert got == {("A_1", 5): 3.0, ("A_1 ", 0): 9.0}

    # A restart without new deliveries changes nothing.
    q = loads_upsert.run_loads_upsert(spark, read_stream(spark, src, "building_loads", 1), table, ckpt)
    q.awaitTermination()
    assert loads_upsert.read_current(spark, table).count() == 2

    # Superseded rows are gone from the compacted table, and the stream goes on from it.
    compacted = loads_upsert.compact_current(spark, table, f"{state}/compacted")
    assert spark.read.parquet(compacted).count() == 2
    _delivery(spark, src, 4, [_row("A_1", 0, 7.0, 4), _row("A_1 ", 2, 8.0, 2)])
    q = loads_upsert.run_loads_upsert(spark, read_stream(spark, src, "building_loads", 1), compacted, ckpt)
    q.awaitTermination()
    got = {(r.building, r.row_pos): r.plug_loads for r in loads_upsert.read_current(spark, compacted).collect()}
    assert got == {("A_1", 5): 3.0, ("A_1 ", 2): 8.0}


def test_repeated_batches_change_nothing(spark):
    table = f"{tempfile.mkdtemp(prefix='replay-')}/table"
    batch = spark.createDataFrame([_row("A_1", 0, 2.0, 5), _row("A_1", 0, 1.0, 3)], SCHEMA)
    for _ in range(2):
        loads_upsert._upsert_batch(table)(batch, 0)
    assert [r.plug_loads for r in loads_upsert.read_current(spark, table).collect()] == [2.0]


def test_only_own_folders_are_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        remove_subfolder(spark, str(tmp_path))
    own = fresh_subfolder(str(tmp_path), "own")
    spark.range(1).write.parquet(own)
    remove_subfolder(spark, own)
    assert tmp_path.exists() and not os.path.exists(own)


def test_upsert_of_a_whole_table_equals_batch_current_versions(spark, odd):
    got = loads_upsert.loads_current_upsert(spark, odd)
    expected = current_versions(spark.read.parquet(f"{odd}/building_loads.parquet"))
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def _readings(spark, folder, rows):
    schema = "gauge string, metric string, datum string, value_text string, received_at timestamp_ntz"
    spark.createDataFrame([("g", "temperature", d, v, dt.datetime(2025, 6, day)) for d, v, day in rows], schema).coalesce(1) \
        .write.mode("append").parquet(os.path.join(folder, "gauge_readings.parquet"))


def test_gauge_stream_takes_overlapping_files_late_readings_and_restarts(spark):
    src, state = tempfile.mkdtemp(prefix="gauge-src-"), tempfile.mkdtemp(prefix="gauge-state-")

    def run():
        stream = read_stream(spark, src, "gauge_readings", 1)
        gauge_stream.run_gauge_stream(spark, stream, f"{state}/table", f"{state}/ckpt").awaitTermination()
        return {r.hour_start.hour: (r.value, r.n_values) for r in gauge_stream.read_hourly(spark, f"{state}/table").collect()}

    _readings(spark, src, [("02.06.2025 10:00", "4,0", 3), ("02.06.2025 12:15", "---", 3)])
    _readings(spark, src, [("02.06.2025 10:00", "9,0", 2), ("02.06.2025 10:30", "8,0", 2), ("02.06.2025 11:00", "1.234", 2)])
    assert run() == {10: (6.0, 2), 11: (None, 0), 12: (None, 0)}
    # A backfill that arrives weeks later, one row of it a repeat.
    _readings(spark, src, [("02.06.2025 10:45", "0,0", 29), ("02.06.2025 10:30", "8,0", 2)])
    assert run() == {10: (4.0, 3), 11: (None, 0), 12: (None, 0)}
    stored = {part: spark.read.parquet(f"{state}/table/{part}") for part in ("readings", "hours")}
    # The repeat was not stored again, and only the hour of the late reading was computed anew.
    assert stored["readings"].count() == 6
    last = stored["hours"].agg(F.max("batch_id")).first()[0]
    assert [r.hour_start.hour for r in stored["hours"].where(F.col("batch_id") == last).collect()] == [10]
    assert run() == {10: (4.0, 3), 11: (None, 0), 12: (None, 0)}
