"""Data checks that report instead of raising: share sums and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from districtflow.operators.weather import PV_AZIMUTHS, PV_TILTS

SHARE_TOLERANCE = 1e-9


def share_sum_check(weights: DataFrame, tolerance: float = SHARE_TOLERANCE) -> DataFrame:
    """Per site and technology: do the PV orientation weights sum to one, all known and non-null?"""
    known = F.col("tilt").isin(*PV_TILTS) & F.col("azimuth").isin(*PV_AZIMUTHS)
    stats = weights.groupBy("site", "technology").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("weight").isNull()).alias("n_null"),
        F.count_if(~F.coalesce(known, F.lit(False))).alias("n_unknown"))
    ok = ((F.abs(F.col("total") - 1.0) <= tolerance) & (F.col("n_null") == 0) & (F.col("n_unknown") == 0))
    return stats.select("site", "technology", "total", "n", "n_null", "n_unknown", ok.alias("ok"))


def check_references(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Child keys without a parent row."""
    return child.select(*keys).distinct().join(parent.select(*keys).distinct(), keys, "left_anti")
