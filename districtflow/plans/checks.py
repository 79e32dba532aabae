"""Cross-table reference checks: rows that point at something the other tables do not have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from districtflow.operators import weather
from districtflow.operators.loads import FILE_KEY
from districtflow.operators.quality import check_references
from districtflow.sources.tables import Tables


def _report(orphans: DataFrame, check: str, item) -> DataFrame:
    return orphans.select(F.lit(check).alias("check"), "site", item.alias("item"))


def reference_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per orphan: (check, site, item).

    - sidecar_without_loads / loads_without_sidecar: file keys on one side only;
    - weight_without_orientation: PV weights for a tilt and azimuth that is not computed;
    - cost_site_without_stock: sites with cost parameters but no buildings;
    - station_without_weather: stock sites whose weather station has no weather file.
    Nothing is renamed or dropped silently; each check is an anti join on distinct keys.
    """
    t = Tables(spark, data_dir)
    file_item = F.concat_ws("/", "folder", "building")
    loads_files = t.building_loads.select(*FILE_KEY)
    sidecar_files = t.building_sidecars.select(*FILE_KEY)
    orientations = weather.surfaces(spark, include_flat=False).select("tilt", "azimuth")
    stations = t.building_stock.select("site", "station").distinct()
    weather_stations = t.weather_hours.select("station").distinct()
    parts = [
        _report(check_references(sidecar_files, loads_files, FILE_KEY), "sidecar_without_loads", file_item),
        _report(check_references(loads_files, sidecar_files, FILE_KEY), "loads_without_sidecar", file_item),
        _report(check_references(t.pv_weights.select("site", "technology", "tilt", "azimuth"),
                                 t.pv_weights.select("site", "technology", "tilt", "azimuth")
                                 .join(orientations, ["tilt", "azimuth"], "left_semi"),
                                 ["site", "technology", "tilt", "azimuth"]),
                "weight_without_orientation", F.concat_ws("/", "technology", "tilt", "azimuth")),
        _report(check_references(t.cost_params.select("site"), t.building_stock.select("site"), ["site"]),
                "cost_site_without_stock", F.col("site")),
        _report(check_references(stations, stations.join(weather_stations, "station", "left_semi"),
                                 ["site", "station"]),
                "station_without_weather", F.col("station")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
