"""Building stock: merge surveys, project to future horizons, move vintages, split new builds.

Stock tables are small per site (one row per topology and cluster), but every step
is keyed by site so a single job covers any number of districts. Lookup tables
(sectors, zoning, shares) are fixed parameters and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from districtflow.functions.tables import literal_rows, parameter_table

STOCK_KEY = ["site", "topology", "cluster"]

# Building clusters of each sector (exact names; the house clusters use an en dash).
SECTOR_CLUSTERS = {
    "Wohnen": ["Einfamilienhaus (1995–2001)", "Einfamilienhaus (ab 2002)", "Mehrfamilienhaus (ab 2002)"],
    "Hochschule": ["Bibliothek", "Kantine", "Schule"],
    "Forschung": ["Labor"],
    "Medien": ["Rechenzentrum"],
    "Gewerbe": ["Alten-Pflegeheim", "Büro", "Einkaufszentrum", "Einzelhandel", "Fitnesscenter", "Hotel",
                "Kindergarten", "Krankenhaus", "Lagerhalle", "Parkhaus", "Produktion", "Restaurant",
                "Sonstiges", "Sporthalle", "Supermarkt", "Theater"],
}

# Zoning figures per sector: floor area available in the zoning plan and area built today (m²).
ZONING_M2 = {
    "Gewerbe": (5122822.0, 1314408.0),
    "Wohnen": (282444.0, 280418.0),
    "Medien": (177007.0, 135080.0),
    "Forschung": (288891.0, 139109.0),
    "Hochschule": (138247.0, 91198.0),
}

# Share of growth reached by each future horizon (not compounded).
HORIZON_FACTORS = [("statusquo", 0, None), ("2035", 1, 0.25), ("2050", 2, 0.60)]

# New-build share of the unit increase per horizon.
NEW_BUILD_SHARE = {"statusquo": 0.0, "2035": 0.1662, "2050": 0.4156}

OLD_VINTAGE = "(1995–2001)"
NEW_VINTAGE = "(ab 2002)"
RESIDENTIAL_SECTOR = "Wohnen"

# Heat-supply topologies simulated per weather file, and the simulator's spelling of each.
TOPOLOGIES = [("central", "central"), ("decentral", "decentral"), ("low_temp_central", "lt-central")]
PERIOD_HORIZONS = {"p1": "statusquo", "p2": "2035", "p3": "2050"}


def sector_table(spark: SparkSession) -> DataFrame:
    """cluster -> sector, growth (available / built - 1)."""
    rows = []
    for sector, clusters in SECTOR_CLUSTERS.items():
        available, built = ZONING_M2[sector]
        for cluster in clusters:
            rows.append((cluster, sector, available / built - 1.0))
    return parameter_table(spark, rows, "cluster string, sector string, growth double")


def merge_stock(stock: DataFrame) -> DataFrame:
    """Sum area and units of both survey sources per site, topology and exact cluster name."""
    return stock.groupBy(*STOCK_KEY).agg(
        F.coalesce(F.sum("area_m2_statusquo"), F.lit(0.0)).alias("area_m2"),
        F.coalesce(F.sum("units_statusquo"), F.lit(0)).cast("long").alias("units"),
        F.count(F.lit(1)).alias("n_rows"))


def growth_rates(stock: DataFrame) -> DataFrame:
    """Sector and relative sector growth of every distinct cluster name; unknown names grow 0."""
    sectors = F.broadcast(sector_table(stock.sparkSession))
    return (stock.select("cluster").distinct()
            .join(sectors, "cluster", "left")
            .select("cluster", "sector", F.coalesce("growth", F.lit(0.0)).alias("growth")))


def _horizons(spark: SparkSession) -> DataFrame:
    return parameter_table(spark, HORIZON_FACTORS, "horizon string, horizon_rank int, factor double")


def project_stock(merged: DataFrame, growth: DataFrame) -> DataFrame:
    """Status quo plus 2035 and 2050 rows: area x (1 + f x growth), units rounded half to even."""
    with_growth = merged.join(growth.select("cluster", "growth"), "cluster", "left")
    scale = F.lit(1.0) + F.col("factor") * F.coalesce(F.col("growth"), F.lit(0.0))
    projected = with_growth.select("*", literal_rows(HORIZON_FACTORS, "horizon string, horizon_rank int, factor double"))
    return projected.select(
        *STOCK_KEY, "horizon",
        F.when(F.col("factor").isNull(), F.col("area_m2")).otherwise(F.col("area_m2") * scale)
        .alias("area_m2"),
        F.when(F.col("factor").isNull(), F.col("units"))
        .otherwise(F.bround(F.col("units") * scale, 0).cast("long")).alias("units"))


def reallocate_vintage(projected: DataFrame, horizon: str = "2050") -> DataFrame:
    """Per site and topology in ``horizon``: each '(ab 2002)' row gains the area and units of all
    '(1995–2001)' rows, which become 0 — only where both kinds exist."""
    w = Window.partitionBy("site", "topology", "horizon")
    is_old = F.col("cluster").contains(OLD_VINTAGE)
    is_new = F.col("cluster").contains(NEW_VINTAGE)
    old_area = F.sum(F.when(is_old, F.col("area_m2"))).over(w)
    old_units = F.sum(F.when(is_old, F.col("units"))).over(w)
    both = F.bool_or(is_old).over(w) & F.bool_or(is_new).over(w)
    active = (F.col("horizon") == F.lit(horizon)) & both
    return projected.select(
        *STOCK_KEY, "horizon",
        F.when(active & is_old, F.lit(0.0))
        .when(active & is_new, F.col("area_m2") + F.coalesce(old_area, F.lit(0.0)))
        .otherwise(F.col("area_m2")).alias("area_m2"),
        F.when(active & is_old, F.lit(0).cast("long"))
        .when(active & is_new, F.col("units") + F.coalesce(old_units, F.lit(0)).cast("long"))
        .otherwise(F.col("units")).cast("long").alias("units"))


def stock_projection(stock: DataFrame) -> DataFrame:
    """Merged, projected and vintage-reallocated stock per site, topology, cluster and horizon."""
    return reallocate_vintage(project_stock(merge_stock(stock), growth_rates(stock)))


def split_existing_new(projection: DataFrame, growth: DataFrame) -> DataFrame:
    """Residential rows pass whole; others split into '{cluster}_existing' and '{cluster}_new'.

    new = floor((units - previous horizon's units) x share), taken before zero-area
    rows are dropped; existing = units - new; the new row is omitted when new is 0.
    """
    spark = projection.sparkSession
    shares = parameter_table(spark, 
        [(h, rank, NEW_BUILD_SHARE[h]) for h, rank, _ in HORIZON_FACTORS],
        "horizon string, horizon_rank int, share double")
    w = Window.partitionBy(*STOCK_KEY).orderBy("horizon_rank")
    staged = (projection.join(F.broadcast(shares), "horizon", "inner")
              .join(growth.select("cluster", "sector"), "cluster", "left")
              .withColumn("prev_units", F.lag("units", 1, 0).over(w))
              .filter(F.col("area_m2") != 0))
    new_units = F.floor((F.col("units") - F.col("prev_units")) * F.col("share")).cast("long")
    residential = F.coalesce(F.col("sector") == F.lit(RESIDENTIAL_SECTOR), F.lit(False))
    parts = F.when(
        residential,
        F.array(F.struct(F.col("cluster").alias("building"), F.lit(None).cast("string").alias("subtype"),
                         F.col("units").alias("units"))),
    ).otherwise(F.filter(
        F.array(
            F.struct(F.concat(F.col("cluster"), F.lit("_existing")).alias("building"),
                     F.lit("existing").alias("subtype"), (F.col("units") - new_units).alias("units")),
            F.struct(F.concat(F.col("cluster"), F.lit("_new")).alias("building"),
                     F.lit("newBuild").alias("subtype"), new_units.alias("units"))),
        lambda p: (p["subtype"] == F.lit("existing")) | (p["units"] != 0)))
    exploded = staged.select("site", "topology", "horizon", "cluster", "area_m2",
                             F.explode(parts).alias("p"))
    return exploded.select("site", "topology", "horizon", F.col("p.building").alias("building"),
                           "cluster", F.col("p.subtype").alias("subtype"), "area_m2",
                           F.col("p.units").cast("long").alias("units"))


def scenario_grid(weather: DataFrame) -> DataFrame:
    """Every dated weather file of a station x the three topologies, named as building scenarios."""
    spark = weather.sparkSession
    files = weather.select("station", "weather_file").distinct()
    stem = F.regexp_replace(F.col("weather_file"), r"\.csv$", "")
    parts = F.split(stem, r"\.")
    period = F.get(parts, 1)
    periods = parameter_table(spark, list(PERIOD_HORIZONS.items()), "period string, horizon string")
    dated = (files.withColumn("period", period)
             .withColumn("climate", F.substring(F.get(parts, 0), 5, 1 << 20))
             .join(F.broadcast(periods), "period", "inner"))
    grid = dated.select("*", literal_rows(TOPOLOGIES, "topology string, sim_topology string"))
    return grid.select(
        "station", "weather_file", "climate", "period", "horizon", "topology", "sim_topology",
        F.concat_ws("_", "horizon", "climate", "topology").alias("scenario_name"))


def building_specs(stock: DataFrame, weather: DataFrame) -> DataFrame:
    """Per site and building scenario: weather file and building list handed to the load simulator."""
    stations = stock.select("site", "station").distinct()
    grid = scenario_grid(weather)
    split = split_existing_new(stock_projection(stock), growth_rates(stock))
    scenarios = stations.join(grid, "station", "inner")
    specs = scenarios.join(split, ["site", "horizon", "topology"], "inner")
    return specs.select(
        "site", "scenario_name", "weather_file", "building",
        F.concat(F.col("cluster"), F.lit(" | "), F.col("sim_topology")).alias("based_on"),
        F.col("area_m2").alias("floor_area"), F.col("units").alias("num_apart"), "subtype",
        F.lit(True).alias("calculate_cooling"), F.lit("heatLoad").alias("sh_option"),
        F.lit("total").alias("peak_heat_option"))


def building_spec_documents(specs: DataFrame) -> DataFrame:
    """One nested document per site and scenario: weather file plus a map building -> specification."""
    spec = F.struct("based_on", "floor_area", "num_apart", "subtype", "calculate_cooling",
                    "sh_option", "peak_heat_option")
    return specs.groupBy("site", "scenario_name", "weather_file").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("building", spec.alias("spec")))))
        .alias("buildings"))


def simulation_gaps(specs: DataFrame, files: DataFrame, matched: DataFrame, growth: DataFrame) -> DataFrame:
    """Buildings planned for simulation beside the result files received, by the building's planned name.

    ``files`` lists the received files (site, folder, building), ``matched`` their stock clusters. A file counts
    for its cluster: '_new' buildings, housing as it is, all others '_existing'; without a cluster it keeps its name.
    """
    named = files.select("site", "folder", "building").distinct().join(matched, ["site", "folder", "building"], "left").join(
        growth.select("cluster", "sector"), "cluster", "left")
    building = (F.when(F.col("cluster").isNull(), F.col("building")).when(F.col("is_new"), F.concat("cluster", F.lit("_new")))
                .when(F.col("sector") == "Wohnen", F.col("cluster")).otherwise(F.concat("cluster", F.lit("_existing"))))
    received = named.groupBy("site", F.col("folder").alias("scenario_name"), building.alias("building")).agg(F.count("*").alias("n_files"))
    planned = specs.select("site", "scenario_name", "building", "floor_area", F.lit(True).alias("planned"))
    status = F.when(F.col("planned").isNull(), "unplanned").when(F.col("n_files").isNull(), "missing").otherwise("ok")
    return planned.join(received, ["site", "scenario_name", "building"], "full_outer").select(
        "site", "scenario_name", "building", "floor_area", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"), status.alias("status"))
