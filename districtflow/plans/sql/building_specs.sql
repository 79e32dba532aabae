-- Per site and building scenario: its weather file and the buildings handed to the load simulator.
WITH sectors(cluster, sector) AS (VALUES
  ('Einfamilienhaus (1995–2001)', 'Wohnen'), ('Einfamilienhaus (ab 2002)', 'Wohnen'), ('Mehrfamilienhaus (ab 2002)', 'Wohnen'),
  ('Bibliothek', 'Hochschule'), ('Kantine', 'Hochschule'), ('Schule', 'Hochschule'), ('Labor', 'Forschung'),
  ('Rechenzentrum', 'Medien'), ('Alten-Pflegeheim', 'Gewerbe'), ('Büro', 'Gewerbe'), ('Einkaufszentrum', 'Gewerbe'),
  ('Einzelhandel', 'Gewerbe'), ('Fitnesscenter', 'Gewerbe'), ('Hotel', 'Gewerbe'), ('Kindergarten', 'Gewerbe'),
  ('Krankenhaus', 'Gewerbe'), ('Lagerhalle', 'Gewerbe'), ('Parkhaus', 'Gewerbe'), ('Produktion', 'Gewerbe'),
  ('Restaurant', 'Gewerbe'), ('Sonstiges', 'Gewerbe'), ('Sporthalle', 'Gewerbe'), ('Supermarkt', 'Gewerbe'), ('Theater', 'Gewerbe')
), zoning(sector, available, built) AS (VALUES
  ('Gewerbe', 5122822.0, 1314408.0), ('Wohnen', 282444.0, 280418.0), ('Medien', 177007.0, 135080.0),
  ('Forschung', 288891.0, 139109.0), ('Hochschule', 138247.0, 91198.0)
), growth AS (
  SELECT c.cluster, s.sector, coalesce(z.available / z.built - 1, 0) AS growth
  FROM (SELECT DISTINCT cluster FROM building_stock) c LEFT JOIN sectors s USING (cluster) LEFT JOIN zoning z USING (sector)
), merged AS (
  SELECT site, topology, cluster, coalesce(sum(area_m2_statusquo), 0) AS area_m2,
         CAST(coalesce(sum(units_statusquo), 0) AS BIGINT) AS units, count(*) AS n_rows
  FROM building_stock GROUP BY ALL
), projected AS (
  SELECT m.site, m.topology, m.cluster, h.horizon,
         CASE WHEN h.f IS NULL THEN m.area_m2 ELSE m.area_m2 * (1 + h.f * g.growth) END AS area_m2,
         CASE WHEN h.f IS NULL THEN m.units ELSE CAST(round_even(m.units * (1 + h.f * g.growth), 0) AS BIGINT) END AS units
  FROM merged m JOIN growth g USING (cluster)
  CROSS JOIN (VALUES ('statusquo', NULL), ('2035', 0.25), ('2050', 0.60)) h(horizon, f)
), flags AS (
  SELECT site, topology, horizon,
         bool_or(contains(cluster, '(1995–2001)')) AND bool_or(contains(cluster, '(ab 2002)')) AS both_kinds,
         sum(area_m2) FILTER (WHERE contains(cluster, '(1995–2001)')) AS old_area,
         sum(units) FILTER (WHERE contains(cluster, '(1995–2001)')) AS old_units
  FROM projected GROUP BY ALL
), realloc AS (
SELECT p.site, p.topology, p.cluster, p.horizon,
       CASE WHEN p.horizon = '2050' AND f.both_kinds AND contains(p.cluster, '(1995–2001)') THEN 0.0
            WHEN p.horizon = '2050' AND f.both_kinds AND contains(p.cluster, '(ab 2002)') THEN p.area_m2 + f.old_area
            ELSE p.area_m2 END AS area_m2,
       CAST(CASE WHEN p.horizon = '2050' AND f.both_kinds AND contains(p.cluster, '(1995–2001)') THEN 0
            WHEN p.horizon = '2050' AND f.both_kinds AND contains(p.cluster, '(ab 2002)') THEN p.units + f.old_units
            ELSE p.units END AS BIGINT) AS units
FROM projected p JOIN flags f USING (site, topology, horizon)
), prev AS (
  SELECT r.*, g.sector,
         coalesce(lag(r.units) OVER (PARTITION BY r.site, r.topology, r.cluster
                                     ORDER BY CASE r.horizon WHEN 'statusquo' THEN 0 WHEN '2035' THEN 1 ELSE 2 END), 0)
           AS prev_units,
         CASE r.horizon WHEN 'statusquo' THEN 0.0 WHEN '2035' THEN 0.1662 ELSE 0.4156 END AS share
  FROM realloc r LEFT JOIN growth g USING (cluster)
), kept AS (
  SELECT *, CAST(floor((units - prev_units) * share) AS BIGINT) AS n_new FROM prev WHERE area_m2 <> 0
), split AS (
SELECT site, topology, horizon, cluster AS building, cluster, CAST(NULL AS VARCHAR) AS subtype, area_m2, units
FROM kept WHERE sector = 'Wohnen'
UNION ALL
SELECT site, topology, horizon, cluster || '_existing', cluster, 'existing', area_m2, units - n_new
FROM kept WHERE sector IS DISTINCT FROM 'Wohnen'
UNION ALL
SELECT site, topology, horizon, cluster || '_new', cluster, 'newBuild', area_m2, n_new
FROM kept WHERE sector IS DISTINCT FROM 'Wohnen' AND n_new <> 0
), f AS (
  SELECT DISTINCT station, weather_file, string_split(regexp_replace(weather_file, '\.csv$', ''), '.') AS parts
  FROM weather_hours
), d AS (
  SELECT station, weather_file, parts[2] AS period, substr(parts[1], 5) AS climate FROM f WHERE parts[2] IN ('p1', 'p2', 'p3')
), grid AS (
SELECT station, weather_file, climate, period,
       CASE period WHEN 'p1' THEN 'statusquo' WHEN 'p2' THEN '2035' ELSE '2050' END AS horizon, t.topology, t.sim_topology,
       CASE period WHEN 'p1' THEN 'statusquo' WHEN 'p2' THEN '2035' ELSE '2050' END || '_' || climate || '_' || t.topology AS scenario_name
FROM d CROSS JOIN (VALUES ('central', 'central'), ('decentral', 'decentral'), ('low_temp_central', 'lt-central')) t(topology, sim_topology)
), stations AS (
  SELECT DISTINCT site, station FROM building_stock
)
SELECT s.site, g.scenario_name, g.weather_file, x.building, x.cluster || ' | ' || g.sim_topology AS based_on,
       x.area_m2 AS floor_area, x.units AS num_apart, x.subtype, true AS calculate_cooling,
       'heatLoad' AS sh_option, 'total' AS peak_heat_option
FROM stations s JOIN grid g USING (station)
JOIN split x ON x.site = s.site AND x.horizon = g.horizon AND x.topology = g.topology
