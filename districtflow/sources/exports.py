"""Raw exports of weather services, PV simulations and the technology catalogue, as typed tables.

Weather and PV files lie in a folder per station and keep their names, which tell the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from districtflow.functions.columns import hour_of_year
from districtflow.operators.weather import weather_year_resolution
from districtflow.sources.files import path_names, read_delimited, read_orientation_matrix, read_positional_series

#: Column of each measure in weather files, and of each catalogue field in its export.
WEATHER_COLUMNS = {"ghi": "radiation_downwelling", "dhi": "radiation_diffuse", "temp_c": "air_temperature_mean",
                   "wind_ms": "wind_speed", "pressure_hpa": "pressure_surface"}
CATALOG_COLUMNS = {"technology": "Technologie", "size": "Dimensionierung", "size_unit": "Dimensionierungseinheit",
                   "year": "Jahr", "parameter": "Parameter", "value": "Wert"}


def _with_station(rows: DataFrame) -> DataFrame:
    names = path_names(F.col("file"), 2)
    return rows.withColumns({"station": F.get(names, 0), "weather_file": F.get(names, 1)})


def read_weather_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per hour of every weather file; year and time are null where the name gives no year.

    A file without one of the columns is an error that names it.
    """
    rows = _with_station(read_positional_series(spark, root, dict.fromkeys(WEATHER_COLUMNS.values(), "double"), required=True))
    years = weather_year_resolution(rows).select("station", "weather_file", "year")
    return rows.join(years, ["station", "weather_file"]).select(
        "station", "weather_file", "hour_idx", "year", hour_of_year(F.col("year"), F.col("hour_idx")).alias("ts"),
        *[F.col(column).alias(measure) for measure, column in WEATHER_COLUMNS.items()])


def read_pv_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per hour and orientation of every file of precomputed PV output."""
    return _with_station(read_orientation_matrix(spark, root)).select("station", "weather_file", "ts", "tilt", "azimuth", "value")


def read_catalog_export(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue's rows as text, numbered from 0 in the order of the file; empty text is null."""
    rows = read_delimited(spark, path, dict.fromkeys(CATALOG_COLUMNS.values(), "string"), sep=";", encoding="ISO-8859-1", multi_line=True)
    # A file whose text may span lines is read by one task from its start, so the running number is the position.
    return rows.select(F.monotonically_increasing_id().alias("row_id"), *[F.nullif(F.col(column), F.lit("")).alias(name) for name, column in CATALOG_COLUMNS.items()])
