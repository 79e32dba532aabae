"""Waste heat: surveyed sources and annual targets to hourly heat-pump potential series.

Sources are classified by temperature level, given a daily operating window and
monthly weights, spread over each month's hours along a demand shape and
finally rescaled per level to the site's annual target. Month sums are windows
keyed by (site, scenario, source, month), so every window group holds at most
744 rows whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from districtflow.functions.tables import hour_axis

from districtflow.functions.calendar import calendar_parts
from districtflow.functions.columns import horizon_year, hour_of_year, null_if_any_null_sum
from districtflow.session import materialize_columns

# Surveyed temperature ranges of each level; every other value (null included) is NT.
HT_RANGES = [">=110 °C", "90 - 110 °C"]
MT_RANGES = ["60 - 90 °C"]

# Daily operating windows [start_hour, end_hour) by name key, in priority order:
# the first key found anywhere in the source name (case-sensitive) applies.
OPERATING_RULES = [
    ("Kälteanlage-HUB-Kältezentrale", 0, 24),
    ("NSHV", 0, 24),
    ("zentrales Kühlsystem", 0, 24),
    ("Luftkondensator", 0, 24),
    ("Druckluft", 0, 24),
    ("Abwasser", 0, 24),
    ("Abwärme aus Gewerbekälteanlage", 0, 24),
    ("iKWK Modul", 6, 17),
    ("NEZ Modul", 7, 16),
    ("Glasmodul", 8, 16),
    ("KKM", 8, 16),
    ("RLT", 8, 16),
    ("KM", 7, 22),
    ("Kälte BFS 360", 6, 18),
]
DEFAULT_WINDOW = (0, 24)

# Demand series whose normalised profiles make up each base shape.
SHAPE_SERIES = {
    "heat": ["heat_central-residential", "heat_central-non_residential"],
    "cool": ["cool-residential", "cool-non_residential"],
}

# Target source keys of the levels and the office series.
LEVEL_TARGET_KEYS = {"HT": "ht", "MT": "mt", "NT": "nt", "OFFICE": "office"}
POTENTIAL_SUFFIX = "-low_temperature_potential"

#: Sources of a site that share one copy of its shapes' hours.
SOURCES_PER_SLICE = 64


def potential_name(level: Column) -> Column:
    return F.concat(F.lit("heatpump_"), F.lower(level), F.lit(POTENTIAL_SUFFIX))


def level_of(temp_range: Column) -> Column:
    return (F.when(temp_range.isin(*HT_RANGES), F.lit("HT"))
            .when(temp_range.isin(*MT_RANGES), F.lit("MT"))
            .otherwise(F.lit("NT")))


def classify_heat_sources(sources: DataFrame) -> DataFrame:
    """HT, MT or NT per source from its surveyed temperature range (exact text)."""
    return sources.select("source_id", "site", "temp_range", level_of(F.col("temp_range")).alias("level"))


def _window_bound(name: Column, index: int) -> Column:
    expr = None
    for key, start, end in OPERATING_RULES:
        value = F.lit(start if index == 0 else end)
        cond = name.contains(F.lit(key))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(DEFAULT_WINDOW[index]))


def operating_windows(sources: DataFrame) -> DataFrame:
    """Daily window [start_hour, end_hour) of each source from the first name rule it matches.

    The ordered rule list is a fixed parameter, so the first match is one CASE
    expression evaluated per source — no join and no shuffle.
    """
    name = F.col("name")
    return sources.select("source_id", "name",
                          _window_bound(name, 0).cast("int").alias("start_hour"),
                          _window_bound(name, 1).cast("int").alias("end_hour"))


def availability(hour: Column, weekday: Column, start: Column, end: Column,
                 hours_per_day: Column, weekend: Column) -> Column:
    """min(hours_per_day / max(end - start, 1), 1) inside the window, else 0; 0 on weekends for 'Nein'."""
    factor = F.least(hours_per_day / F.greatest(end - start, F.lit(1)), F.lit(1.0))
    off_weekend = (weekend == F.lit("Nein")) & (weekday >= 5)
    inside = (hour >= start) & (hour < end)
    return F.when(F.coalesce(off_weekend, F.lit(False)), F.lit(0.0)) \
        .when(inside, factor).otherwise(F.lit(0.0))


def _source_attributes(sources: DataFrame) -> DataFrame:
    name = F.col("name")
    return sources.select(
        "source_id", "site", "annual_kwh", "hours_per_day", "weekend", "monthly_kw",
        level_of(F.col("temp_range")).alias("level"),
        _window_bound(name, 0).alias("start_hour"), _window_bound(name, 1).alias("end_hour"))


def availability_mask(sources: DataFrame, year: int = 2025) -> DataFrame:
    """Hourly availability factor of each source over one year, zeros included."""
    spark = sources.sparkSession
    attrs = _source_attributes(sources)
    # Spread the (small) source table before multiplying it by 8760 hours.
    attrs = attrs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source_id")
    hours = attrs.select("*", hour_axis())
    cal = calendar_parts(F.lit(year), F.col("hour_idx"))
    return hours.select(
        "source_id", "hour_idx",
        availability(cal["hour"], cal["weekday"], F.col("start_hour"), F.col("end_hour"),
                     F.col("hours_per_day"), F.col("weekend")).alias("availability"))


def month_weight_array(monthly_kw: Column) -> Column:
    """Twelve month shares of the twelve monthly values; 1/12 each when they sum to 0; all null if one is null."""
    total = F.aggregate(monthly_kw, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(total == 0, F.array_repeat(F.lit(1.0 / 12.0), 12)) \
        .otherwise(F.transform(monthly_kw, lambda x: x / total))


def monthly_weights(sources: DataFrame) -> DataFrame:
    """One row per source and month 1-12 with the month's share of the annual energy."""
    weights = sources.select("source_id", F.posexplode(month_weight_array(F.col("monthly_kw")))
                             .alias("pos", "weight"))
    return weights.select("source_id", (F.col("pos") + 1).cast("int").alias("month"),
                          F.col("weight").cast("double"))


def base_shapes(profiles: DataFrame) -> DataFrame:
    """'heat' and 'cool' shapes per site and scenario: the two class profiles added and renormalised.

    Rows exist for every hour 0-8759 of each site and scenario of the profiles; a
    missing series or null share counts as 0; share is null when the total is 0.
    """
    def value(names):
        return F.sum(F.when(F.col("name").isin(*names), F.coalesce("share", F.lit(0.0))).otherwise(0.0))

    # Complete load files have every hour, so the hours need no axis of their own.
    hours = profiles.groupBy("site", "scenario", "hour_idx").agg(*[value(names).alias(shape) for shape, names in SHAPE_SERIES.items()])
    year = Window.partitionBy("site", "scenario")
    totals = hours.withColumns({f"{shape}_total": F.sum(shape).over(year) for shape in SHAPE_SERIES})
    return totals.select("site", "scenario", F.inline(F.array(*[
        F.struct(F.lit(shape).alias("shape"), "hour_idx", F.when(F.col(f"{shape}_total") != 0, F.col(shape) / F.col(f"{shape}_total")).alias("share"))
        for shape in SHAPE_SERIES])))


def _scenario_year(scenario: Column) -> Column:
    return horizon_year(F.split(scenario, "_").getItem(0))


# Sources whose availability follows the same daily window and weekend rule share an
# "operating class"; within a class the month sums of shape x availability only differ
# by the constant hours-per-day factor, which cancels in the normalisation.
CLASS_KEY = ["shape", "start_hour", "end_hour", "weekday_only", "active"]


def _source_classes(sources: DataFrame) -> DataFrame:
    """Per source: level, shape, operating class, annual kWh and month weights."""
    attrs = _source_attributes(sources)
    factor = F.least(F.col("hours_per_day") / F.greatest(F.col("end_hour") - F.col("start_hour"), F.lit(1)),
                     F.lit(1.0))
    return attrs.select(
        "source_id", "site", "level", "annual_kwh",
        F.when(F.col("level") == "NT", F.lit("cool")).otherwise(F.lit("heat")).alias("shape"),
        "start_hour", "end_hour",
        F.coalesce(F.col("weekend") == F.lit("Nein"), F.lit(False)).alias("weekday_only"),
        F.coalesce(factor != 0, F.lit(False)).alias("active"),
        month_weight_array(F.col("monthly_kw")).alias("weights"))


def disaggregate_annual(sources: DataFrame, shapes: DataFrame) -> DataFrame:
    """Each source's annual kWh spread over the hours of each month, conserving energy.

    kwh = annual_kwh x month weight x the hour's share of its month's basis, which is shape x availability if its
    sum is non-zero, else the shape if that sum is non-zero, else one per hour. NT sources follow the cool shape,
    others heat.
    """
    # A month of a shape is one row with at most 744 hours. It meets the site's sources in slices, so that a site with
    # very many sources is spread over many tasks and others copy no hours; hours are expanded after that.
    src = _source_classes(sources).withColumn("n_slices", F.ceil(F.count("*").over(Window.partitionBy("site", "shape")) / SOURCES_PER_SLICE).cast("int"))
    slices = src.select("site", "shape", "n_slices").distinct().select(
        "site", "shape", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("slice"))
    months = _shape_hours(shapes).groupBy("site", "scenario", "shape", "month").agg(
        F.sum("v").alias("s2"), F.collect_list(F.struct("hour_idx", "hour", "weekend", "v")).alias("hours"))

    def basis(hour, weekend, v):
        inside = (hour >= F.col("start_hour")) & (hour < F.col("end_hour")) & ~(F.col("weekday_only") & weekend) & F.col("active")
        return F.when(inside, v).otherwise(F.lit(0.0))

    of_month = src.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"), F.pmod(F.xxhash64("source_id"), "n_slices").cast("int").alias("slice"))
    spread = of_month.join(months.join(slices, ["site", "shape"]), ["site", "shape", "month", "slice"]).select(
        "site", "scenario", "source_id", "start_hour", "end_hour", "weekday_only", "active", "s2", F.size("hours").alias("n"),
        (F.col("annual_kwh") * F.get(F.col("weights"), F.col("month") - 1)).alias("month_kwh"),
        F.aggregate("hours", F.lit(0.0), lambda total, h: total + basis(h["hour"], h["weekend"], h["v"])).alias("s1"), "hours")
    spread = spread.select("*", F.inline("hours"))  # a step of its own, so that the sum is taken once a month, not for every hour
    fraction = (F.when(F.col("s1") != 0, basis(F.col("hour"), F.col("weekend"), F.col("v")) / F.col("s1"))
                .when(F.col("s2") != 0, F.col("v") / F.col("s2")).otherwise(F.lit(1.0) / F.col("n")))
    return spread.select("site", "scenario", "source_id", "hour_idx", (F.col("month_kwh") * fraction).alias("kwh"))


# Hours of a month with the same availability in every operating class: an hour of day, on weekdays or at weekends.
CELL = ["month", "hour", "weekend"]


def _shape_hours(shapes: DataFrame) -> DataFrame:
    """The shapes' hours with their cell; ``v`` is the share, 0 where it is null."""
    cal = calendar_parts(_scenario_year(F.col("scenario")), F.col("hour_idx"))
    return shapes.select("site", "scenario", "shape", "hour_idx", "share", F.coalesce(F.col("share"), F.lit(0.0)).alias("v"),
                         cal["month"].alias("month"), cal["hour"].alias("hour"), (cal["weekday"] >= 5).alias("weekend"))


def _months(shapes: DataFrame) -> DataFrame:
    """One row per shape and month: its sum ``s2``, its ``n`` hours, and ``cells`` with the sum ``cv`` and the hours of each cell."""
    cells = _shape_hours(shapes).groupBy("site", "scenario", "shape", *CELL).agg(
        F.sum("v").alias("cv"), F.count(F.lit(1)).alias("cn"), F.collect_list(F.struct("hour_idx", "share")).alias("hours"))
    return cells.groupBy("site", "scenario", "shape", "month").agg(
        F.sum("cv").alias("s2"), F.sum("cn").alias("n"), F.collect_list(F.struct("hour", "weekend", "cv", "hours")).alias("cells"))


def _level_months(sources: DataFrame) -> DataFrame:
    """Per site, level and month: the energy ``month_kwh``, null if that of a source is, and the operating ``classes`` with theirs."""
    monthly = _source_classes(sources).select("site", "level", *CLASS_KEY, "annual_kwh", F.posexplode("weights").alias("pos", "w"))
    classes = monthly.groupBy("site", "level", *CLASS_KEY, (F.col("pos") + 1).alias("month")).agg(
        null_if_any_null_sum(F.col("annual_kwh") * F.col("w")).alias("kwh"))
    return classes.groupBy("site", "shape", "level", "month").agg(
        null_if_any_null_sum(F.col("kwh")).alias("month_kwh"),
        F.collect_list(F.struct("start_hour", "end_hour", "weekday_only", "active", "kwh")).alias("classes"))


def _inside(k: Column, cell: Column) -> Column:
    """Whether an operating class works in a cell."""
    return (cell["hour"] >= k["start_hour"]) & (cell["hour"] < k["end_hour"]) & ~(k["weekday_only"] & cell["weekend"]) & k["active"]


def _with_basis(classes: Column) -> Column:
    """A month's operating classes with ``s1``, the shape's sum over the cells in which they work."""
    def basis(k):
        return F.aggregate("cells", F.lit(0.0), lambda total, cell: total + F.when(_inside(k, cell), cell["cv"]).otherwise(F.lit(0.0)))

    return F.transform(classes, lambda k: F.struct(*(k[c].alias(c) for c in ("start_hour", "end_hour", "weekday_only", "active", "kwh")), basis(k).alias("s1")))


def _line(classes: Column, cell: Column) -> tuple[Column, Column]:
    """``coef`` and ``const`` of a cell, which make a level's kWh of an hour ``v x coef + const``.

    The spread is linear and a class's availability depends only on the hour of day and the weekend flag, so the
    coefficients sum over the level's classes: month energy over the basis sum of the class's tier.
    """
    s2, zero = F.col("s2"), F.lit(0.0)
    coef = F.aggregate(classes, zero, lambda total, k: total + F.when(k["s1"] != 0, F.when(_inside(k, cell), k["kwh"] / k["s1"]).otherwise(zero))
                       .when(s2 != 0, k["kwh"] / s2).otherwise(zero))
    const = F.aggregate(classes, zero, lambda total, k: total + F.when((k["s1"] == 0) & (s2 == 0), k["kwh"] / F.col("n")).otherwise(zero))
    return coef, const


def level_hours(sources: DataFrame, shapes: DataFrame) -> DataFrame:
    """Hourly sum of each level's sources per site and scenario, without expanding sources or classes."""
    months = _months(shapes).join(_level_months(sources), ["site", "shape", "month"]).withColumn("classes", _with_basis(F.col("classes")))

    def applied(cell):
        coef, const = _line(F.col("classes"), cell)
        return F.struct(coef.alias("coef"), const.alias("const"), cell["hours"].alias("hours"))

    cells = months.select("site", "scenario", "level", "month_kwh", F.inline(F.transform("cells", applied)))
    level_kwh = F.when(F.col("month_kwh").isNotNull(), F.coalesce("share", F.lit(0.0)) * F.col("coef") + F.col("const"))
    return cells.select("*", F.inline("hours")).select("site", "scenario", "level", "hour_idx", level_kwh.alias("level_kwh"))


def _targets(targets: DataFrame) -> DataFrame:
    """One target row per site and source key (repeated rows are copies)."""
    return targets.dropDuplicates(["site", "source_key"]).select(
        "site", "source_key", "mwh_2025", "mwh_2035", "mwh_2050")


def _target_of_year(year: Column) -> Column:
    return (F.when(year == 2025, F.col("mwh_2025")).when(year == 2035, F.col("mwh_2035"))
            .when(year == 2050, F.col("mwh_2050")))


def _site_levels(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per site: the months of its ``levels`` with their targets over the level's annual sum, and the ``office`` target.

    A level without a sum other than 0 is left out, and so is one with a null in any month.
    """
    of_level = Window.partitionBy("site", "level")
    source_key = F.create_map(*[F.lit(x) for pair in LEVEL_TARGET_KEYS.items() for x in pair])[F.col("level")]
    wanted = _targets(targets).select("site", "source_key", F.struct("mwh_2025", "mwh_2035", "mwh_2050").alias("target"))
    levels = (_level_months(sources).withColumns({"total": F.sum("month_kwh").over(of_level), "missing": F.max(F.col("month_kwh").isNull()).over(of_level)})
              .filter(~F.col("missing") & (F.col("total") != 0)).withColumn("source_key", source_key).join(wanted, ["site", "source_key"], "left"))
    office = wanted.filter(F.col("source_key") == LEVEL_TARGET_KEYS["OFFICE"]).select("site", F.col("target").alias("office"))
    return levels.groupBy("site").agg(F.collect_list(F.struct("level", "month", "classes", "total", "target")).alias("levels")).join(office, "site", "full_outer")


def rescale_to_targets(sources: DataFrame, shapes: DataFrame, targets: DataFrame) -> DataFrame:
    """Four potential series per site, scenario and hour: each level's hourly source sum scaled to its
    annual target (MWh x 1000), and office as the cool shape x its target.

    The spread keeps a level's energy, so its annual sum is known before it meets the hours. A month's hours are one row,
    written once; it meets all that is known of its site in one small row, and its hours are expanded last.
    """
    months = materialize_columns(_months(shapes)).join(_site_levels(sources, targets), "site", "left")
    year, is_heat = _scenario_year(F.col("scenario")), F.col("shape") == "heat"

    def target_kwh(target):
        return F.when(year == 2025, target["mwh_2025"]).when(year == 2035, target["mwh_2035"]).when(year == 2050, target["mwh_2050"]) * 1000.0

    def month_of(level):
        return F.get(F.filter("levels", lambda x: (x["level"] == level) & (x["month"] == F.col("month"))), 0)

    # The heat shape has the levels HT and MT, the cool shape NT and office.
    found = months.select("*", month_of(F.when(is_heat, F.lit("HT")).otherwise(F.lit("NT"))).alias("a"), F.when(is_heat, month_of(F.lit("MT"))).alias("b"))
    ready = found.select("site", "scenario", "shape", "s2", "n", "cells", target_kwh(F.col("office")).alias("office"), *(
        x for c in ("a", "b") for x in (_with_basis(F.col(f"{c}.classes")).alias(f"{c}_classes"), (target_kwh(F.col(f"{c}.target")) / F.col(f"{c}.total")).alias(f"{c}_scale"))))

    def applied(cell):
        lines = [(name, part * F.col(f"{c}_scale")) for c in ("a", "b") for name, part in zip((f"{c}_coef", f"{c}_const"), _line(F.col(f"{c}_classes"), cell))]
        return F.struct(*(part.alias(name) for name, part in lines), cell["hours"].alias("hours"))

    hours = ready.select("site", "scenario", "shape", "office", F.inline(F.transform("cells", applied))).select("*", F.inline("hours"))
    v = F.coalesce("share", F.lit(0.0))
    first, second = (v * F.col(f"{c}_coef") + F.col(f"{c}_const") for c in ("a", "b"))

    def series(level, kwh):
        return F.struct(potential_name(F.lit(level)).alias("name"), "hour_idx", kwh.alias("kwh"))

    return hours.select("site", "scenario", F.inline(F.when(F.col("shape") == "heat", F.array(series("HT", first), series("MT", second)))
                                                     .otherwise(F.array(series("NT", first), series("OFFICE", F.col("share") * F.col("office"))))))


def waste_heat_profiles(rescaled: DataFrame) -> DataFrame:
    """Adds year and ts to the rescaled potential series."""
    year = _scenario_year(F.col("scenario"))
    return rescaled.select("site", "scenario", year.cast("int").alias("year"), "name", "hour_idx",
                           hour_of_year(year, F.col("hour_idx")).alias("ts"), "kwh")


def yearly_target_report(profiles: DataFrame, targets: DataFrame) -> DataFrame:
    """Yearly total of each potential series next to its target (kWh)."""
    totals = profiles.groupBy("site", "scenario", "year", "name").agg(F.sum("kwh").alias("total_kwh"))
    keys = F.regexp_extract(F.col("name"), r"^heatpump_([a-z]+)-", 1)
    with_key = totals.withColumn("source_key", keys)
    return (with_key.join(_targets(targets), ["site", "source_key"], "left")
            .select("site", "scenario", "year", "name", "total_kwh",
                    (_target_of_year(F.col("year")) * 1000.0).alias("target_kwh")))


def demand_and_potential(profiles: DataFrame, potentials: DataFrame) -> DataFrame:
    """Central heat demand ``d`` and waste heat ``p`` of every hour; both are null where a present demand series is."""
    key = ["site", "scenario"]
    demand = profiles.filter(F.col("name").isin(*SHAPE_SERIES["heat"])).groupBy(*key, "hour_idx").agg(
        F.sum("kwh").alias("demand"), F.bool_or(F.col("kwh").isNull()).alias("skipped"))
    supply = potentials.groupBy(*key, "hour_idx").agg(F.sum("kwh").alias("potential"))
    hours = demand.join(supply, [*key, "hour_idx"], "left")
    zero = F.lit(0.0)
    wanted, offered = (F.when(~F.col("skipped"), F.greatest(zero, F.coalesce(c, zero))) for c in ("demand", "potential"))
    return hours.select(*key, "hour_idx", "skipped", wanted.alias("d"), offered.alias("p"))


def waste_heat_coverage(profiles: DataFrame, potentials: DataFrame) -> DataFrame:
    """How much of each scenario's central heat demand its waste heat covers, hour by hour.

    ``profiles`` has the demand series, ``potentials`` the waste-heat series. Hours in which a present demand
    series is null are only counted (``n_skipped``).
    """
    key, zero = ["site", "scenario"], F.lit(0.0)

    def total(value):
        return F.coalesce(F.sum(value), zero) / 1000.0

    sums = demand_and_potential(profiles, potentials).groupBy(*key).agg(
        total(F.col("d")).alias("demand_mwh"), total(F.col("p")).alias("potential_mwh"),
        total(F.when(~F.col("skipped"), F.least("d", "p"))).alias("covered_mwh"),
        F.greatest(zero, F.coalesce(F.max(F.col("d") - F.col("p")), zero)).alias("residual_peak_kwh"), F.count_if("skipped").alias("n_skipped"))
    return sums.select(*key, "demand_mwh", "potential_mwh", "covered_mwh",
                       F.when(F.col("demand_mwh") != 0, F.col("covered_mwh") / F.col("demand_mwh")).alias("coverage"), "residual_peak_kwh", "n_skipped")


def heat_storage_need(hours: DataFrame) -> DataFrame:
    """The smallest heat store that lets waste heat cover as much demand as any store could.

    ``hours`` comes from ``demand_and_potential``. The store starts the year empty and loses nothing. ``balance`` is
    potential less demand since then. Heat is missing whenever the balance falls below all earlier values, so
    the balance above its least value so far is what an unlimited store holds, and only as much of that is useful
    as the balance will still fall. The largest useful content is the size needed.
    """
    key, zero = ["site", "scenario"], F.lit(0.0)
    year = Window.partitionBy(*key).orderBy("hour_idx")
    past = year.rowsBetween(Window.unboundedPreceding, 0)
    # Read backwards, what is still to come is a frame that grows; one that shrinks is searched again for every hour.
    future = Window.partitionBy(*key).orderBy(F.desc("hour_idx")).rowsBetween(Window.unboundedPreceding, 0)
    balances = hours.withColumn("balance", F.sum(F.coalesce(F.col("p") - F.col("d"), zero)).over(past))
    contents = (balances.withColumn("least", F.least(zero, F.min("balance").over(past)))
                .withColumn("useful", F.least(F.col("balance") - F.col("least"), F.col("balance") - F.min("balance").over(future))))
    sums = contents.groupBy(*key).agg(
        F.coalesce(F.sum("d"), zero).alias("demand"), F.coalesce(F.sum(F.least("d", "p")), zero).alias("direct"),
        F.min("least").alias("least"), F.max("useful").alias("store"))
    covered = F.greatest(F.col("direct"), F.col("demand") + F.col("least"))
    return sums.select(*key, (F.col("direct") / 1000).alias("direct_mwh"), (covered / 1000).alias("covered_mwh"),
                       F.when(F.col("demand") != 0, covered / F.col("demand")).alias("coverage"), (F.col("store") / 1000).alias("storage_mwh"))
