"""Demand: current building load files to carrier series, hourly profiles and totals.

The six simulated loads map linearly onto four carriers. Buildings are summed where
the rows of a site's scenario lie together, and every later step works on the much
smaller hourly table. Windows are keyed by series, which bounds each window group
at 8760 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from districtflow.functions.columns import (hour_of_year, horizon_year, null_if_any_null_sum,
                                            safe_share)
from districtflow.operators.loads import FILE_KEY, counted_rows, folder_parts

SERIES_KEY = ["site", "scenario", "name"]
#: Carriers that have one series per building class; heat has one per topology as well.
PLAIN_CARRIERS = ("electricity", "mobility", "cool")


def _carrier_terms() -> list[tuple[str, object]]:
    """(name template, kWh expression) of the four carriers; {cls} is the building class."""
    return [
        ("electricity", F.col("plug_loads")),
        ("mobility", F.col("emob")),
        ("heat", F.col("space_heat") + F.col("dhw")),
        ("cool", F.col("space_cool") + F.col("process_cool")),
    ]


def _expand_carriers(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Four rows per building-hour: series name and kWh (null when a term is null)."""
    cls = F.when(F.col("is_residential"), F.lit("residential")).otherwise(F.lit("non_residential"))
    entries = []
    for carrier, kwh in _carrier_terms():
        if carrier == "heat":
            name = F.concat(F.lit("heat_"), F.col("topology"), F.lit("-"), cls)
        else:
            name = F.concat(F.lit(carrier + "-"), cls)
        entries.append(F.struct(name.alias("name"), kwh.cast("double").alias("kwh")))
    return rows.select(*keep, F.inline(F.array(*entries)))


def carrier_demand(loads: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Per building file and hour, the four carrier demands with their series names.

    Uses current file versions with a sidecar, hours 0-8759; incomplete files stay.
    """
    rows = counted_rows(loads, sidecars, require_complete=False)
    return _expand_carriers(rows, ["site", "scenario", "topology", "building", "hour_idx"]) \
        .select("site", "scenario", "topology", "building", "hour_idx", "name", "kwh")


def hourly_series_stats(loads: DataFrame, sidecars: DataFrame, beside_heat: tuple[str, ...] = PLAIN_CARRIERS) -> DataFrame:
    """Per site, scenario, series and hour: kwh (null if any term is null), non-null sum and file count.

    ``annual_kwh`` is the year's sum of the series' non-null kwh. Only complete files (all hours 0-8759) with a sidecar count.
    ``beside_heat`` names the other carriers that are wanted, one at least; the loads of the rest are neither read nor moved.
    """
    rows = counted_rows(loads, sidecars, require_complete=True)
    terms = dict(_carrier_terms())
    heat, terms = terms["heat"], {carrier: terms[carrier] for carrier in beside_heat}
    # Heat has a series per topology. The other carriers of a building class are summed side by side, in one row.
    cls = F.when(F.col("is_residential"), F.lit("residential")).otherwise(F.lit("non_residential"))
    none = F.lit(None).cast("double")
    pair = F.array(F.struct(cls.alias("series"), F.lit(False).alias("is_heat"), *(kwh.cast("double").alias(carrier) for carrier, kwh in terms.items())),
                   F.struct(F.concat(F.lit("heat_"), F.col("topology"), F.lit("-"), cls).alias("series"), F.lit(True).alias("is_heat"),
                            *(value.alias(carrier) for carrier, value in zip(terms, (heat.cast("double"), none, none)))))
    key = ["site", "scenario", "series", "is_heat"]
    sums = rows.select("site", "scenario", "hour_idx", F.inline(pair)).groupBy(*key, "hour_idx").agg(
        *(F.struct(null_if_any_null_sum(F.col(c)).alias("kwh"), F.sum(c).alias("kwh_nonnull")).alias(c) for c in terms),
        F.count(F.lit(1)).alias("n_buildings"))
    year = Window.partitionBy(*key)
    sums = sums.withColumns({f"{c}_year": F.sum(f"{c}.kwh").over(year) for c in terms})

    def series(name, c):
        return F.struct(name.alias("name"), "hour_idx", F.col(f"{c}.kwh").alias("kwh"), F.col(f"{c}.kwh_nonnull").alias("kwh_nonnull"),
                        "n_buildings", F.col(f"{c}_year").alias("annual_kwh"))

    others = F.array(*(series(F.concat(F.lit(f"{c}-"), F.col("series")), c) for c in terms))
    return sums.select("site", "scenario", F.inline(F.when(F.col("is_heat"), F.array(series(F.col("series"), next(iter(terms))))).otherwise(others)))


def hourly_demand(loads: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Sum of carrier demand over all complete files per site, scenario, series and hour."""
    return hourly_series_stats(loads, sidecars).select(
        "site", "scenario", "name", F.col("hour_idx").cast("int"), "kwh", "n_buildings")


def normalize_profiles(stats: DataFrame) -> DataFrame:
    """Hourly profiles with ts and share = kwh / annual sum of non-null kwh of its series (null when that sum is 0 or null)."""
    horizon = F.split(F.col("scenario"), "_").getItem(0)
    return stats.select("site", "scenario", "name", F.col("hour_idx").cast("int"), hour_of_year(horizon_year(horizon), F.col("hour_idx")).alias("ts"),
                        "kwh", safe_share(F.col("kwh"), F.col("annual_kwh")).alias("share"))


def demand_profiles(loads: DataFrame, sidecars: DataFrame, beside_heat: tuple[str, ...] = PLAIN_CARRIERS) -> DataFrame:
    """Hourly carrier profiles per site and scenario with each hour's share of the annual total."""
    return normalize_profiles(hourly_series_stats(loads, sidecars, beside_heat))


def site_series_grid(totals: DataFrame) -> DataFrame:
    """'{series}-demand' amounts for every scenario and series name that occur in the same site.

    ``totals`` holds (site, scenario, name, amount), one row per series. Each
    scenario's series are gathered into one small array, a window over the site
    unites the names, and a name absent from a scenario gets 0. Groups are bounded
    by a site's scenarios times the carrier series, and the upstream load
    pipeline runs once.
    """
    per_scenario = totals.groupBy("site", "scenario").agg(
        F.collect_list(F.struct("name", "amount")).alias("entries"))
    site_names = F.array_distinct(F.flatten(
        F.collect_list(F.transform("entries", lambda e: e["name"])).over(Window.partitionBy("site"))))
    with_names = (per_scenario.withColumn("site_names", site_names)
                  .select("site", "scenario", "entries", F.explode("site_names").alias("series")))
    amount = F.get(F.filter("entries", lambda e: e["name"].eqNullSafe(F.col("series"))), 0)["amount"]
    return with_names.select("site", "scenario", F.concat(F.col("series"), F.lit("-demand")).alias("name"),
                             F.coalesce(amount, F.lit(0.0)).alias("amount"))


def annual_totals_from_stats(stats: DataFrame) -> DataFrame:
    """Annual kWh per site, scenario and '{series}-demand' from hourly series statistics."""
    return site_series_grid(stats.groupBy(*SERIES_KEY).agg(F.sum("kwh_nonnull").alias("amount")))


def annual_demand_totals(loads: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Annual kWh per site, scenario and '{series}-demand', zero for series seen only elsewhere in the site.

    Carrier rows are summed straight to one row per series (a map-side partial
    aggregate), never through the hourly table, so a site's files need not meet.
    """
    rows = counted_rows(loads, sidecars, require_complete=True, together=tuple(FILE_KEY))
    carriers = _expand_carriers(rows, ["site", "scenario"])
    return site_series_grid(carriers.groupBy(*SERIES_KEY).agg(F.sum("kwh").alias("amount")))


def scenario_comparison(totals: DataFrame, name: str | None = None) -> DataFrame:
    """Annual demand in MWh per series across scenarios: status quo first, then by year, then scenario name."""
    if name is not None:
        totals = totals.filter(F.col("name") == F.lit(name))
    horizon = F.split(F.col("scenario"), "_").getItem(0)
    order = Window.partitionBy("site", "name").orderBy(
        (horizon != F.lit("statusquo")).asc(), horizon_year(horizon).asc_nulls_last(),
        F.col("scenario").asc())
    return totals.select(
        "site", "name", "scenario", (F.col("amount") / 1000.0).alias("amount_mwh"),
        F.row_number().over(order).cast("int").alias("position"))


def district_peak_loads(hourly: DataFrame) -> DataFrame:
    """Peak hour, peak kWh, annual kWh and full-load hours per site, scenario and series."""
    kwh = F.col("kwh")
    peak_order = F.when(kwh.isNotNull(), F.struct((-kwh).alias("neg"), F.col("hour_idx").alias("h")))
    stats = hourly.groupBy(*SERIES_KEY).agg(
        F.max(kwh).alias("peak_kwh"),
        F.min_by("hour_idx", peak_order).cast("int").alias("peak_hour_idx"),
        F.sum(kwh).alias("annual_kwh"),
        F.count_if(kwh.isNull()).alias("n_null_hours"))
    return (stats.filter(F.col("peak_kwh").isNotNull())
            .select(*SERIES_KEY, "peak_kwh", "peak_hour_idx", "annual_kwh",
                    F.when(F.col("peak_kwh") > 0, F.col("annual_kwh") / F.col("peak_kwh"))
                    .alias("full_load_hours"),
                    "n_null_hours"))


def electrified_peak_load(profiles: DataFrame, cops: DataFrame) -> DataFrame:
    """Peak electricity load of each scenario when air heat pumps supply its decentral heat.

    ``cops`` has the hourly efficiency (``value``) per site and scenario; scenarios without any are left out. Series
    that a scenario lacks count as 0. Hours with a null in a present series, or without a positive efficiency,
    are only counted (``n_skipped``).
    """
    key, kwh, zero = ["site", "scenario"], F.col("kwh"), F.lit(0.0)
    classes = ("residential", "non_residential")
    is_base = F.col("name").isin(*(f"{carrier}-{c}" for carrier in ("electricity", "mobility") for c in classes))
    is_heat = F.col("name").isin(*(f"heat_decentral-{c}" for c in classes))
    hours = profiles.groupBy(*key, "hour_idx").agg(
        F.coalesce(F.sum(F.when(is_base, kwh)), zero).alias("base"), F.coalesce(F.sum(F.when(is_heat, kwh)), zero).alias("heat"),
        F.bool_or((is_base | is_heat) & kwh.isNull()).alias("has_null"))
    joined = hours.join(cops.select(*key, "hour_idx", F.col("value").alias("cop"), F.lit(1).alias("known")), [*key, "hour_idx"], "left")
    counts = ~F.col("has_null") & F.coalesce(F.col("cop") > 0, F.lit(False))
    loads = joined.select(*key, "hour_idx", "known", F.when(counts, F.col("base")).alias("base"),
                          F.when(counts, F.col("heat") / F.col("cop")).alias("pumps")).withColumn("total", F.col("base") + F.col("pumps"))
    first_peak = F.when(F.col("total").isNotNull(), F.struct(-F.col("total"), F.col("hour_idx")))
    return loads.groupBy(*key).agg(
        F.max("base").alias("base_peak_kwh"), F.max("total").alias("total_peak_kwh"),
        F.min_by("hour_idx", first_peak).cast("int").alias("peak_hour_idx"),
        (F.coalesce(F.sum("base"), zero) / 1000).alias("base_mwh"), (F.coalesce(F.sum("pumps"), zero) / 1000).alias("heat_pump_mwh"),
        F.count_if(F.col("total").isNull()).alias("n_skipped"), F.count("known").alias("known")).where("known > 0").drop("known")


def skipped_files(loads: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Load files left out of the demand profiles, with the reason."""
    from districtflow.operators.loads import load_file_checks

    checks = load_file_checks(loads, sidecars)
    reason = (F.when(~F.col("has_sidecar"), F.lit("missing sidecar"))
              .when(F.col("n_hours") != 8760, F.lit("incomplete hours")))
    return checks.filter(~F.col("has_sidecar") | (F.col("n_hours") != 8760)).select(
        *FILE_KEY, "n_hours", "has_sidecar", reason.alias("reason"))


__all__ = ["carrier_demand", "hourly_demand", "demand_profiles", "annual_demand_totals",
           "scenario_comparison", "district_peak_loads", "folder_parts", "skipped_files"]
