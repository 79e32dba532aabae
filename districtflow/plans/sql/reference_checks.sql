-- Rows that point at something the other tables lack: one row per check, site and item.
WITH load_files AS (
  SELECT DISTINCT site, folder, building FROM building_loads
), sidecar_files AS (
  SELECT DISTINCT site, folder, building FROM building_sidecars
), weights AS (
  SELECT DISTINCT site, technology, tilt, azimuth FROM pv_weights
), stations AS (
  SELECT DISTINCT site, station FROM building_stock
)
SELECT 'sidecar_without_loads' AS "check", site, folder || '/' || building AS item
FROM (SELECT * FROM sidecar_files EXCEPT SELECT * FROM load_files)
UNION ALL
SELECT 'loads_without_sidecar', site, folder || '/' || building
FROM (SELECT * FROM load_files EXCEPT SELECT * FROM sidecar_files)
UNION ALL
SELECT 'weight_without_orientation', site, technology || '/' || tilt || '/' || azimuth
FROM weights WHERE NOT (tilt IN (30, 90) AND azimuth IN (90, 135, 180, 225, 270))
UNION ALL
SELECT 'cost_site_without_stock', site, site
FROM (SELECT DISTINCT site FROM cost_params EXCEPT SELECT site FROM building_stock)
UNION ALL
SELECT 'station_without_weather', site, station
FROM stations WHERE station NOT IN (SELECT DISTINCT station FROM weather_hours)
