"""Weather years: dating, quality checks, sun position, plane irradiance, solar heat, PV and wind.

All formulas are native column expressions evaluated per weather hour. The sun
position is computed once per weather hour before the rows are multiplied by
surface orientations, and fixed parameter tables (orientations, turbines' curve
segments) are broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from districtflow.functions.tables import literal_rows, parameter_table

from districtflow.functions.columns import carnot_cop

HOUR_KEY = ["station", "weather_file", "hour_idx"]

# Period tokens of weather file names and the year each stands for.
PERIOD_YEARS = [("p1", 2020), ("p2", 2035), ("p3", 2050), ("reference", 2011)]
OVERRIDE_RANGE = (2000, 2500)
DEFAULT_YEAR = 2025

LATITUDE, LONGITUDE = 52.43, 13.54
ALBEDO = 0.25
MAX_ZENITH_FOR_DNI = 88.0
PV_TILTS = [30, 90]
PV_AZIMUTHS = [90, 135, 180, 225, 270]
FLAT = (0, 180)

# Flat-plate collector: optical efficiency, linear and quadratic loss coefficients; inlet temperature.
COLLECTOR = (0.718, 3.89, 0.018)
COLLECTOR_INLET_C = 50.0

# Crystalline-silicon module temperature/irradiance coefficients k1..k6 and system losses.
PV_K = (-0.017162, -0.040289, -0.004681, 0.000148, 0.000169, 0.000005)
PV_TEMP_COEFF = 0.035
PV_SYSTEM_LOSS = 0.10

# Wind: measurement and intermediate heights, roughness of the first profile step;
# hub height, displacement height and roughness of the second.
WIND_MEASURED_M, WIND_MID_M, WIND_Z0_OPEN = 10.0, 60.0, 0.03
HUB_M, DISPLACEMENT_M, HUB_Z0 = 40.0, 16.57, 0.091

AIR_SINK_C = 50.0
AIR_COP_NAME = "heatpump_air-profile"


def weather_hours(weather: DataFrame) -> DataFrame:
    return weather.withColumn("hour_idx", F.col("row_pos"))


def weather_year_resolution(weather: DataFrame, override: int | None = None) -> DataFrame:
    """Year of each weather file from the first whole period token of its name, or an override."""
    files = weather.select("station", "weather_file").distinct()
    tokens = F.split(F.col("weather_file"), r"[._]")
    period = None
    year = None
    for token, y in PERIOD_YEARS:
        has = F.array_contains(tokens, token)
        period = F.when(has, F.lit(token)) if period is None else period.when(has, F.lit(token))
        year = F.when(has, F.lit(y)) if year is None else year.when(has, F.lit(y))
    staged = files.withColumn("period", period).withColumn("token_year", year)
    if override is None:
        status = F.when(F.col("period").isNotNull(), F.lit("ok")).otherwise(F.lit("missing"))
        out_year = F.col("token_year")
    else:
        in_range = OVERRIDE_RANGE[0] <= override <= OVERRIDE_RANGE[1]
        status = (F.when(F.col("period").isNotNull(), F.lit("ambiguous"))
                  .otherwise(F.lit("ok" if in_range else "out_of_range")))
        out_year = F.when(F.col("period").isNull() & F.lit(in_range), F.lit(override))
    return staged.select("station", "weather_file", "period", out_year.cast("int").alias("year"),
                         status.alias("status"))


def diffuse_fraction_expr(ghi: Column, dhi: Column) -> Column:
    """dhi / ghi, 0 when missing, when ghi is 0 or when negative; not capped at 1."""
    ratio = F.when(ghi != 0, dhi / ghi)
    return F.coalesce(F.greatest(ratio, F.lit(0.0)), F.lit(0.0))


def diffuse_fraction(weather: DataFrame) -> DataFrame:
    return weather.select("station", "weather_file", F.col("row_pos").alias("hour_idx"),
                          diffuse_fraction_expr(F.col("ghi"), F.col("dhi")).alias("diffuse_fraction"))


def weather_quality_check(weather: DataFrame, limit: float = 0.05, hours: int = 8760) -> DataFrame:
    """A weather file passes when strictly fewer than ``limit`` of its hours have negative DHI."""
    any_null = (F.col("ghi").isNull() | F.col("dhi").isNull() | F.col("temp_c").isNull()
                | F.col("wind_ms").isNull())
    stats = weather.groupBy("station", "weather_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("dhi") < 0).alias("n_negative"),
        F.count_if(any_null).alias("n_null"))
    ok = (F.col("n_negative") < F.lit(limit) * F.col("n_rows")) & (F.col("n_rows") == hours)
    return stats.select("station", "weather_file", "n_rows", "n_negative", "n_null", ok.alias("ok"))


def passing_weather(weather: DataFrame, limit: float = 0.05) -> DataFrame:
    """Weather rows of files that pass the quality check."""
    good = weather_quality_check(weather, limit).filter("ok").select("station", "weather_file")
    return weather.join(good, ["station", "weather_file"], "left_semi")


def sun_position(hour_idx: Column, latitude: float = LATITUDE, longitude: float = LONGITUDE) -> dict[str, Column]:
    """Zenith and azimuth (degrees from north) of the sun for an hour of a 365-day year, UTC, no refraction."""
    doy = F.floor(hour_idx / 24) + 1
    hour = hour_idx % 24
    g = F.lit(2 * math.pi) * (doy - 1 + (hour - 12) / 24.0) / 365.0
    decl = (F.lit(0.006918) - 0.399912 * F.cos(g) + 0.070257 * F.sin(g) - 0.006758 * F.cos(2 * g)
            + 0.000907 * F.sin(2 * g) - 0.002697 * F.cos(3 * g) + 0.00148 * F.sin(3 * g))
    eot = 229.18 * (F.lit(0.000075) + 0.001868 * F.cos(g) - 0.032077 * F.sin(g)
                    - 0.014615 * F.cos(2 * g) - 0.040849 * F.sin(2 * g))
    h = F.radians(15.0 * (hour - 12) + F.lit(longitude) + eot / 4.0)
    lat = math.radians(latitude)
    cos_z = F.lit(math.sin(lat)) * F.sin(decl) + F.lit(math.cos(lat)) * F.cos(decl) * F.cos(h)
    zenith = F.degrees(F.acos(F.least(F.greatest(cos_z, F.lit(-1.0)), F.lit(1.0))))
    azimuth = 180.0 + F.degrees(F.atan2(F.sin(h), F.cos(h) * F.lit(math.sin(lat)) - F.tan(decl) * F.lit(math.cos(lat))))
    return {"zenith_deg": zenith, "azimuth_deg": azimuth}


def solar_position(weather: DataFrame, latitude: float = LATITUDE, longitude: float = LONGITUDE) -> DataFrame:
    sun = sun_position(F.col("row_pos"), latitude, longitude)
    return weather.select("station", "weather_file", F.col("row_pos").alias("hour_idx"),
                          sun["zenith_deg"].alias("zenith_deg"), sun["azimuth_deg"].alias("azimuth_deg"))


def surface_rows(include_flat: bool = True) -> list[tuple[int, int]]:
    """(tilt, azimuth) of the computed PV orientations, and the flat collector plane."""
    rows = [(t, a) for t in PV_TILTS for a in PV_AZIMUTHS]
    if include_flat:
        rows.append(FLAT)
    return rows


def surfaces(spark: SparkSession, include_flat: bool = True) -> DataFrame:
    return parameter_table(spark, surface_rows(include_flat), "tilt int, azimuth int")


def _irradiance_terms(ghi: Column, dhi: Column, zenith: Column, sun_az: Column,
                      tilt: Column, azimuth: Column) -> tuple[Column, Column]:
    """(dni, poa) for an isotropic sky."""
    cos_z = F.cos(F.radians(zenith))
    dni_raw = (ghi - dhi) / cos_z
    dni = F.when((zenith >= MAX_ZENITH_FOR_DNI) | (dni_raw < 0), F.lit(0.0)).otherwise(dni_raw)
    t = F.radians(tilt)
    cos_aoi = cos_z * F.cos(t) + F.sin(F.radians(zenith)) * F.sin(t) * F.cos(F.radians(sun_az - azimuth))
    poa = (dni * F.greatest(cos_aoi, F.lit(0.0)) + dhi * (1 + F.cos(t)) / 2
           + ghi * F.lit(ALBEDO) * (1 - F.cos(t)) / 2)
    return dni, poa


def _with_sun(weather: DataFrame) -> DataFrame:
    sun = sun_position(F.col("row_pos"))
    return weather.select("station", "weather_file", F.col("row_pos").alias("hour_idx"), "ghi", "dhi", "temp_c",
                          sun["zenith_deg"].alias("zenith"), sun["azimuth_deg"].alias("sun_az"))


def plane_irradiance(weather: DataFrame) -> DataFrame:
    """DNI and irradiance on each tilted surface (ten PV orientations and the flat plane)."""
    hours = _with_sun(weather)
    expanded = hours.select("*", literal_rows(surface_rows(), "tilt int, azimuth int"))
    ghi = F.coalesce(F.col("ghi"), F.lit(0.0))
    dhi = F.coalesce(F.col("dhi"), F.lit(0.0))
    dni, poa = _irradiance_terms(ghi, dhi, F.col("zenith"), F.col("sun_az"), F.col("tilt"), F.col("azimuth"))
    return expanded.select(*HOUR_KEY, "tilt", "azimuth", dni.alias("dni"), poa.alias("poa"))


def solar_thermal_yield(weather: DataFrame) -> DataFrame:
    """Flat-plate collector efficiency and heat yield (W/m²) per weather hour, on the flat surface."""
    hours = _with_sun(weather)
    ghi = F.coalesce(F.col("ghi"), F.lit(0.0))
    dhi = F.coalesce(F.col("dhi"), F.lit(0.0))
    _, poa = _irradiance_terms(ghi, dhi, F.col("zenith"), F.col("sun_az"), F.lit(FLAT[0]), F.lit(FLAT[1]))
    # Mean air temperature of the whole file as a window (one file is 8760 hours), so the
    # weather table is read once.
    t_mean = F.avg("temp_c").over(Window.partitionBy("station", "weather_file"))
    staged = hours.withColumn("t_mean", t_mean).withColumn("irradiance", poa)
    e = F.col("irradiance")
    dt = F.lit(COLLECTOR_INLET_C) + (F.lit(COLLECTOR_INLET_C) - F.col("t_mean")) - F.col("temp_c")
    eta0, a1, a2 = COLLECTOR
    eta = F.when(F.col("temp_c").isNull(), F.lit(None).cast("double")).when(
        e > 0, F.greatest(F.lit(0.0), F.lit(eta0) - a1 * F.col("delta_t") / e - a2 * F.col("delta_t") ** 2 / e)
    ).otherwise(F.lit(0.0))
    return (staged.withColumn("delta_t", dt).withColumn("eta", eta)
            .select(*HOUR_KEY, "irradiance", "delta_t", "eta", (F.col("eta") * e).alias("power_w_m2")))


def pv_output(irradiance: Column, temp_c: Column) -> Column:
    """Module output per installed watt at an irradiance on its surface, after system losses."""
    g = irradiance / 1000.0
    lg = F.log(F.when(irradiance > 0, g))
    t = temp_c + PV_TEMP_COEFF * irradiance - 25.0
    k1, k2, k3, k4, k5, k6 = PV_K
    rel = (F.lit(1.0) + k1 * lg + k2 * lg * lg + t * (F.lit(k3) + k4 * lg + k5 * lg * lg) + k6 * t * t)
    y = F.least(F.greatest(g * rel, F.lit(0.0)), F.lit(1.0))
    return F.when(temp_c.isNull(), F.lit(None).cast("double")).when(irradiance <= 0, F.lit(0.0)).otherwise(y * (1.0 - PV_SYSTEM_LOSS))


def _pv_hours(weather: DataFrame) -> DataFrame:
    """Weather hours with the sun's position and the irradiances that PV output is computed from."""
    ghi = F.coalesce(F.col("ghi"), F.lit(0.0))
    return (_with_sun(weather).withColumn("pv_dhi", ghi * diffuse_fraction_expr(F.col("ghi"), F.col("dhi"))).withColumn("pv_ghi", ghi))


def _pv_irradiance(tilt: Column, azimuth: Column) -> Column:
    return _irradiance_terms(F.col("pv_ghi"), F.col("pv_dhi"), F.col("zenith"), F.col("sun_az"), tilt, azimuth)[1]


def pv_orientation_yield(weather: DataFrame) -> DataFrame:
    """Fixed-mount PV output per installed watt for the ten orientations, after system losses."""
    expanded = _pv_hours(weather).select("*", literal_rows(surface_rows(include_flat=False), "tilt int, azimuth int"))
    staged = expanded.withColumn("e", _pv_irradiance(F.col("tilt"), F.col("azimuth")))
    return staged.select(*HOUR_KEY, "tilt", "azimuth", pv_output(F.col("e"), F.col("temp_c")).alias("output_per_w"))


def pv_feedin(weather: DataFrame, weights: DataFrame, stock: DataFrame) -> DataFrame:
    """Roof and facade feed-in per site and weather file: area-weighted sums of orientation yields.

    Files failing the weather check are skipped. Weights of unknown orientations contribute nothing; a null
    weight or output makes the hour null. An hour keeps its ten outputs in one array and meets the weights of a
    site and technology as one row, so nothing is expanded and grouped again.
    """
    orientations = surface_rows(include_flat=False)
    surface = F.array(*[F.struct(F.lit(t).alias("tilt"), F.lit(a).alias("azimuth")) for t, a in orientations])
    outputs = F.transform(F.transform(surface, lambda s: _pv_irradiance(s["tilt"], s["azimuth"])), lambda e: pv_output(e, F.col("temp_c")))
    hours = _pv_hours(passing_weather(weather)).select(*HOUR_KEY, outputs.alias("outputs"))
    place = F.array_position(surface, F.struct(F.col("tilt"), F.col("azimuth")))
    known = F.when(place > 0, F.struct(place.cast("int").alias("place"), "weight"))
    parts = weights.dropDuplicates(["site", "technology", "tilt", "azimuth"]).groupBy("site", "technology").agg(F.collect_list(known).alias("parts"))
    by_station = parts.join(stock.select("site", "station").distinct(), "site")
    value = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["weight"] * F.get("outputs", p["place"] - 1))
    return hours.join(by_station, "station").select("site", "technology", "weather_file", "hour_idx", value.alias("value"))


def skipped_weather_files(weather: DataFrame) -> DataFrame:
    return weather_quality_check(weather).filter(~F.col("ok"))


def hub_speed_exprs(wind_ms: Column) -> tuple[Column, Column]:
    v60 = wind_ms * math.log(WIND_MID_M / WIND_Z0_OPEN) / math.log(WIND_MEASURED_M / WIND_Z0_OPEN)
    hub = v60 * (math.log((HUB_M - DISPLACEMENT_M) / HUB_Z0) / math.log((WIND_MID_M - DISPLACEMENT_M) / HUB_Z0))
    return v60, hub


def hub_wind_speed(weather: DataFrame) -> DataFrame:
    """Wind speed at 60 m and at hub height from the 10 m measurement, two logarithmic profile steps."""
    v60, hub = hub_speed_exprs(F.col("wind_ms"))
    return weather.select("station", "weather_file", F.col("row_pos").alias("hour_idx"),
                          v60.alias("v60_ms"), hub.alias("hub_ms"))


def power_curves(curves: DataFrame) -> DataFrame:
    """One row per turbine: its rated power and its sampled points as an array ordered by wind speed."""
    return curves.dropDuplicates(["turbine", "wind_ms"]).groupBy("turbine").agg(
        F.max("power_kw").alias("rated_kw"), F.array_sort(F.collect_list(F.struct("wind_ms", "power_kw"))).alias("points"))


def wind_feedin(weather: DataFrame, curves: DataFrame) -> DataFrame:
    """Hourly output per rated power for each weather file and turbine, by linear interpolation of its curve.

    Every hour meets every turbine once, which is the size of the result; outside its curve a turbine gives nothing.
    """
    _, hub = hub_speed_exprs(F.col("wind_ms"))
    hours = weather.select("station", "weather_file", F.col("row_pos").alias("hour_idx"), hub.alias("hub_ms"))
    hub_ms = F.col("hub_ms")
    below = F.array_max(F.filter("points", lambda p: p["wind_ms"] <= hub_ms))
    above = F.array_min(F.filter("points", lambda p: p["wind_ms"] >= hub_ms))
    staged = hours.crossJoin(power_curves(curves)).withColumn("below", below).withColumn("above", above)
    v0, p0, v1, p1 = (F.col(c) for c in ("below.wind_ms", "below.power_kw", "above.wind_ms", "above.power_kw"))
    power = F.when(v0.isNull() | v1.isNull(), F.lit(0.0)).when(v0 == v1, p0).otherwise(p0 + (p1 - p0) * (hub_ms - v0) / (v1 - v0))
    value = F.when(hub_ms.isNotNull(), F.round(F.try_divide(power, F.col("rated_kw")), 7))
    return staged.select("station", "weather_file", "turbine", "hour_idx", value.alias("value"))


def air_source_cop(weather: DataFrame, sink_c: float = AIR_SINK_C, grade: float = 0.4) -> DataFrame:
    """Hourly COP of air-source heat pumps from outdoor air temperature."""
    return weather.select("station", "weather_file", F.col("row_pos").alias("hour_idx"),
                          F.lit(AIR_COP_NAME).alias("name"),
                          carnot_cop(F.col("temp_c"), sink_c, grade).alias("cop"))
