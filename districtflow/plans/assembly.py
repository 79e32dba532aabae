"""The model data package: parameters of every component and hourly sequences per site and scenario."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from districtflow.functions.columns import carnot_cop, horizon_year, hour_of_year
from districtflow.functions.tables import hour_axis, literal_rows, parameter_table
from districtflow.operators import assembly as ops, costs as cost_ops, demand, gauges, heat_pumps as hp_ops, waste_heat as wh_ops, weather
from districtflow.plans import costs as cost_plans
from districtflow.session import materialize, materialize_columns
from districtflow.sources.tables import Tables

COST_YEARS = [2025, 2035, 2050]
ALL = "ALL"
KEY = ["site", "scenario"]
WEATHER_PERIODS = {"p1": "statusquo", "p2": "2035", "p3": "2050"}
#: Dated weather files, with their climate and period.
WEATHER_NAME = r"^try_([^.]+)\.(p[123])\.csv$"
TURBINE = "T100-A"
POTENTIALS = [f"heatpump_{key}{wh_ops.POTENTIAL_SUFFIX}" for key in ("ht", "mt", "nt", "office")]
EFFICIENCIES = [component + hp_ops.COP_SUFFIX for component in hp_ops.COMPONENTS]
AIR_EFFICIENCY = "heatpump_air" + hp_ops.COP_SUFFIX
VOLATILE = ["pv_roof-profile", "pv_facade-profile", "wind-profile", "heat_lt_central-solarthermal-profile"]


def scenario_year(scenario: Column) -> Column:
    return horizon_year(F.split(scenario, "_").getItem(0)).cast("int")


def component_table(t: Tables) -> DataFrame:
    """Group, name and declared attributes of every component that the parameter tables speak of."""
    def declared(df, group, name, attribute):
        return df.select(F.lit(group).alias("grp"), name.alias("name"), attribute.alias("attribute"), F.lit(None).cast("string").alias("value"))

    costed = declared(t.cost_params.filter(F.col("name").isNotNull()), "costed", F.col("name"), F.col("var_name"))
    pumps = declared(t.heat_targets, "heatpumps", F.concat(F.lit("heatpump_"), "source_key"),
                     F.explode(F.array(F.lit("capacity_potential"), F.lit("full_load_time_max"))))
    panels = declared(t.pv_weights, "volatile", F.concat(F.lit("pv_"), "technology"), F.lit("profile"))
    return costed.unionByName(pumps).unionByName(panels).distinct()


def expand_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of every site of the building stock, plus their buses."""
    t = Tables(spark, data_dir)
    return ops.expand_components(t.building_stock.select(F.col("site").alias("region")).distinct(), component_table(t))


def overlay_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of each site and cost year with cost parameters laid over them.

    Layer 0 is the parameter table as given (scenario 'ALL', then 'scenario_{year}'), layer 1 the annualised
    capacity costs computed from it; later layers win, then later listed scenarios.
    """
    t = Tables(spark, data_dir)
    given = t.cost_params.filter(F.col("name").isNotNull()).groupBy("site", "scenario", "name", "var_name").agg(
        F.max_by("var_value", "row_id").alias("var_value")).select("*", F.lit(0).alias("layer"))
    annual = cost_ops.annual_capacity_costs(t.cost_params).select("site", "scenario", "name", F.inline(F.array(*[
        F.struct(F.lit(c).alias("var_name"), F.col(c).alias("var_value")) for c in ("capacity_cost", "storage_capacity_cost")])),
        F.lit(1).alias("layer"))
    layers = given.unionByName(annual).withColumnRenamed("site", "region").withColumn("var_value", F.col("var_value").cast("string"))
    regions = t.cost_params.select(F.col("site").alias("region")).distinct()
    selection = regions.select("region", literal_rows(
        [(f"scenario_{y}", scenario, rank) for y in COST_YEARS for scenario, rank in ((ALL, 0), (f"scenario_{y}", 1))],
        "package string, scenario string, scenario_rank int"))
    declared = component_table(t).unionByName(annual.select(F.lit("costed").alias("grp"), "name", F.col("var_name").alias("attribute"),
                                                            F.lit(None).cast("string").alias("value"))).distinct()
    return ops.overlay_elements(ops.expand_components(regions, declared), layers, selection)


@dataclass
class PackageInputs:
    """Results that several parts of a package read, written once to the checkpoint folder."""

    tables: Tables
    profiles: DataFrame
    totals: DataFrame
    rescaled: DataFrame


def package_inputs(spark: SparkSession, data_dir: str) -> PackageInputs:
    t = Tables(spark, data_dir)
    stats = materialize_columns(demand.hourly_series_stats(t.building_loads, t.building_sidecars))
    profiles = demand.normalize_profiles(stats)
    rescaled = materialize_columns(wh_ops.rescale_to_targets(t.heat_sources, wh_ops.base_shapes(profiles), t.heat_targets))
    return PackageInputs(t, profiles, materialize(demand.annual_totals_from_stats(stats)), rescaled)


def package_elements(spark: SparkSession, data_dir: str, inputs: PackageInputs | None = None) -> DataFrame:
    """Every parameter of every component per site and scenario, with the layer that it comes from.

    Layers from the lowest on: catalogue values, their annualised cost, the cost of solar collectors, air heat
    pumps, annual demand, heat-pump capacities. No list of components limits the names.
    """
    inputs = inputs or package_inputs(spark, data_dir)
    scenarios = inputs.totals.select(*KEY).distinct().withColumn("cost_scenario", F.concat(F.lit("scenario_"), scenario_year(F.col("scenario")).cast("string")))
    parameters = materialize(cost_plans.catalog_parameters(spark, data_dir))
    annual = cost_ops.catalog_capacity_costs(parameters)
    solar = cost_ops.solar_thermal_capacity_cost(parameters, inputs.tables.building_stock)
    air = cost_plans.air_heat_pump_costs(spark, data_dir).withColumnRenamed("capacity_cost", "capacity_cost_overnight")
    air = air.withColumn("capacity_cost", cost_ops.annualised_cost(F.col("capacity_cost_overnight"), F.col("fixom_cost"), F.col("lifetime").cast("long")))
    dynamic = hp_ops.percentile_capacity(hp_ops.align_energy_cop(inputs.rescaled))
    capacity = hp_ops.heat_pump_capacities(dynamic, hp_ops.static_capacity(inputs.tables.heat_targets))

    def of_year(df, on):
        return scenarios.join(df.withColumnRenamed("scenario", "cost_scenario"), on).drop("cost_scenario")

    def long(df, columns):
        return df.select(*KEY, "name", F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in columns])))

    def of_scenario(df, columns):
        return long(df.join(scenarios.select(*KEY), KEY, "left_semi"), columns)

    layers = {
        "catalogue": of_year(parameters, "cost_scenario").select(*KEY, "name", F.col("var_name").alias("attribute"), F.col("var_value").alias("value")),
        "catalogue_cost": long(of_year(annual, "cost_scenario"), ["capacity_cost"]),
        "solar_cost": long(of_year(solar, ["site", "cost_scenario"]), ["capacity_cost"]),
        "air_cost": of_scenario(air, ["capacity_cost_overnight", "fixom_cost", "lifetime", "marginal_cost", "capacity_cost"]),
        "demand": long(inputs.totals, ["amount"]),
        "capacity": of_scenario(capacity, ["capacity_potential", "full_load_time_max"])}
    stacked = None
    for rank, (layer, rows) in enumerate(layers.items()):
        rows = rows.select("*", F.lit(layer).alias("layer"), F.lit(rank).alias("rank"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return ops.winning_parameters(stacked)


def _site_stations(t: Tables) -> DataFrame:
    """The weather station of every site; a site with several takes the first."""
    return t.building_stock.groupBy("site").agg(F.min("station").alias("station"))


def _weather_scenario(weather_file: str = "weather_file") -> Column:
    """The scenario that a dated weather file stands for."""
    period = F.regexp_extract(weather_file, WEATHER_NAME, 2)
    horizon = F.create_map(*[F.lit(x) for pair in WEATHER_PERIODS.items() for x in pair])[period]
    return F.concat_ws("_", horizon, F.regexp_extract(weather_file, WEATHER_NAME, 1))


def _site_scenarios(t: Tables) -> DataFrame:
    """Site, station, weather file and scenario of every dated weather file."""
    files = t.weather_hours.filter(F.col("weather_file").rlike(WEATHER_NAME)).select("station", "weather_file").distinct()
    return _site_stations(t).join(files.withColumn("scenario", _weather_scenario()), "station")


def _series(df: DataFrame, year: Column | None = None) -> DataFrame:
    year = scenario_year(F.col("scenario")) if year is None else year
    return df.select(*KEY, "name", "hour_idx", hour_of_year(year, F.col("hour_idx")).alias("ts"), "value")


def volatile_sequences(spark: SparkSession, data_dir: str, turbine: str = TURBINE) -> DataFrame:
    """Hourly PV, wind and solar-heat profiles per site and scenario, from the site's weather station."""
    t = Tables(spark, data_dir)
    files = _site_scenarios(t)
    dated = t.weather_hours.filter(F.col("weather_file").rlike(WEATHER_NAME))
    # A file's name tells its scenario, so that the hours of all sites need not be joined with it.
    pv = weather.pv_feedin(dated, t.pv_weights, _site_stations(t)).select(
        "site", _weather_scenario().alias("scenario"), F.concat(F.lit("pv_"), "technology", F.lit("-profile")).alias("name"), "hour_idx", "value")
    pv = pv.filter(F.col("name").isin(*VOLATILE))
    wind = weather.wind_feedin(dated, t.power_curves.filter(F.col("turbine") == turbine)).select(
        "station", "weather_file", F.lit("wind-profile").alias("name"), "hour_idx", "value")
    solar = weather.solar_thermal_yield(dated).select(
        "station", "weather_file", F.lit("heat_lt_central-solarthermal-profile").alias("name"), "hour_idx", F.col("power_w_m2").alias("value"))
    by_station = files.join(wind.unionByName(solar), ["station", "weather_file"])
    return _series(pv).unionByName(_series(by_station))


def heatpump_sequences(spark: SparkSession, data_dir: str, rescaled: DataFrame | None = None) -> DataFrame:
    """Hourly waste-heat potentials and heat-pump efficiencies per site and scenario.

    The canal's efficiency is measured at the gauge named for the site, and null without one. Potentials and
    efficiencies share the scenarios, so each has ten series of 8760 hours.
    """
    t = Tables(spark, data_dir)
    if rescaled is None:
        from districtflow.plans.waste_heat import rescale_to_targets
        rescaled = materialize_columns(rescale_to_targets(spark, data_dir))
    potentials = wh_ops.waste_heat_profiles(rescaled).select(*KEY, "name", "hour_idx", F.col("kwh").alias("value"))
    year = scenario_year(F.col("scenario"))
    hourly = gauges.resample_hourly(gauges.parse_gauge_readings(t.gauge_readings.filter(F.col("metric") == "temperature")))
    # A gauge's year is one row, in the order of its hours, so that sites meet it before their own hours are made.
    readings = hourly.groupBy("gauge").agg(F.array_sort(F.collect_list(F.struct("hour_idx", "value")))["value"].alias("measured"))
    measured = t.site_gauges.join(readings, "gauge").select("site", "measured")
    hours = (potentials.select(*KEY).distinct().join(measured, "site", "left").select("*", hour_axis())
             .select(*KEY, year.alias("year"), "hour_idx", F.get("measured", F.col("hour_idx")).alias("measured_c"))
             .select("*", literal_rows([(c,) for c in hp_ops.COMPONENTS], "component string")))
    cop = F.when(F.col("component") == hp_ops.CANAL, carnot_cop(F.col("measured_c"), hp_ops.SINK_C, hp_ops.GRADE)).otherwise(
        hp_ops.fixed_cop(F.col("component"), F.col("year"), F.col("hour_idx")))
    efficiencies = hours.select(*KEY, F.concat("component", F.lit(hp_ops.COP_SUFFIX)).alias("name"), "hour_idx",
                                F.when(F.col("year").isin(*hp_ops.TARGET_YEARS), cop).alias("value"))
    return _series(potentials.unionByName(efficiencies))


def air_heatpump_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly efficiency of air heat pumps per site and scenario, from the outdoor air of the site's weather year."""
    t = Tables(spark, data_dir)
    cops = weather.air_source_cop(t.weather_hours).select("station", "weather_file", "hour_idx", F.lit(AIR_EFFICIENCY).alias("name"), F.col("cop").alias("value"))
    return _series(cops.join(_site_scenarios(t), ["station", "weather_file"]))


def electrified_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak electricity load of a district whose decentral heat comes from air heat pumps, which need most power when it is cold."""
    t = Tables(spark, data_dir)
    profiles = demand.demand_profiles(t.building_loads, t.building_sidecars, beside_heat=("electricity", "mobility"))
    return demand.electrified_peak_load(profiles, air_heatpump_sequences(spark, data_dir))


def overlay_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand shares, solar heat and air heat-pump efficiencies routed into the model's sequence groups."""
    t = Tables(spark, data_dir)
    profiles = demand.demand_profiles(t.building_loads, t.building_sidecars)
    demand_series = profiles.select(*KEY, F.lit("demand").alias("source"), "name", "hour_idx", "ts", F.col("share").alias("value"))
    solar = weather.solar_thermal_yield(t.weather_hours).select(
        "station", "weather_file", "hour_idx", F.lit("solar").alias("source"), F.lit("power").alias("name"), F.col("power_w_m2").alias("value"))
    air = weather.air_source_cop(t.weather_hours).select(
        "station", "weather_file", "hour_idx", F.lit("air").alias("source"), "name", F.col("cop").alias("value"))
    by_weather = solar.unionByName(air).join(_site_scenarios(t), ["station", "weather_file"])
    by_weather = by_weather.select(*KEY, "source", "name", "hour_idx", hour_of_year(scenario_year(F.col("scenario")), F.col("hour_idx")).alias("ts"), "value")
    fixed = parameter_table(spark, [("demand", None, "demands", None), ("solar", "power", "volatile", VOLATILE[3]),
                                    ("air", "heatpump_air-profile", "heatpumps", "heatpump_air-efficiency")],
                            "source string, name string, sequence_group string, column string")
    routes = fixed.select("*", F.lit(None).cast("string").alias("scenario_filter"), F.lit(1).alias("priority"))
    return ops.overlay_sequences(demand_series.unionByName(by_weather), routes)
