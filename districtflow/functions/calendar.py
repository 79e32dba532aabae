"""The hourly year axis.

A model year always has 8760 hours counted from 1 January 00:00, so a leap year
ends on 30 December. Calendar parts (month, hour of day, weekday with Monday 0)
are computed from the timestamp expression itself, never joined from a table.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from districtflow.functions.columns import hour_of_year

HOURS_PER_YEAR = 8760


def calendar_parts(year: Column, hour_idx: Column) -> dict[str, Column]:
    """ts, month, hour of day and weekday (Monday 0, Saturday 5) of an hour of a year."""
    ts = hour_of_year(year, hour_idx)
    return {"ts": ts, "month": F.month(ts), "hour": F.hour(ts), "weekday": F.weekday(ts)}
