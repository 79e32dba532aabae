-- Nearest catalogue size (5 to 100 kW) of each sized cluster, ties to the smaller size.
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
), proj AS (
SELECT p.site, p.topology, p.cluster, p.horizon,
       CASE WHEN p.horizon = '2050' AND f.both_kinds AND contains(p.cluster, '(1995–2001)') THEN 0.0
            WHEN p.horizon = '2050' AND f.both_kinds AND contains(p.cluster, '(ab 2002)') THEN p.area_m2 + f.old_area
            ELSE p.area_m2 END AS area_m2,
       CAST(CASE WHEN p.horizon = '2050' AND f.both_kinds AND contains(p.cluster, '(1995–2001)') THEN 0
            WHEN p.horizon = '2050' AND f.both_kinds AND contains(p.cluster, '(ab 2002)') THEN p.units + f.old_units
            ELSE p.units END AS BIGINT) AS units
FROM projected p JOIN flags f USING (site, topology, horizon)
), latest AS (
  SELECT site, folder, building, max(delivered_at) AS delivered_at FROM building_loads GROUP BY ALL
), cur AS (
  SELECT DISTINCT l.* FROM building_loads l JOIN latest USING (site, folder, building, delivered_at)
  WHERE l.row_pos BETWEEN 0 AND 8759
), files AS (
  SELECT DISTINCT site, folder, building FROM building_loads
), clusters AS (
  SELECT DISTINCT site, cluster FROM building_stock
), matched AS (
  SELECT f.site, f.folder, f.building, c.cluster,
         row_number() OVER (PARTITION BY f.site, f.folder, f.building ORDER BY length(c.cluster) DESC) AS rn
  FROM files f JOIN clusters c ON f.site = c.site AND starts_with(f.building, c.cluster)
), heat AS (
  SELECT c.site, c.folder, m.cluster, c.row_pos AS hour_idx, sum(c.space_heat) AS heat
  FROM cur c JOIN matched m ON m.rn = 1 AND m.site = c.site AND m.folder = c.folder AND m.building = c.building
  GROUP BY ALL
), keyed AS (
  SELECT h.*, split_part(folder, '_', 1) AS horizon,
         split_part(folder, '_', 2) || '_' || split_part(folder, '_', 3) AS climate,
         array_to_string(string_split(folder, '_')[4:], '_') AS topology
  FROM heat h
), stations AS (
  SELECT DISTINCT site, station FROM building_stock
), cop AS (
  SELECT station, weather_file, row_pos AS hour_idx,
         CASE WHEN temp_c IS NOT NULL AND temp_c <> 50 THEN 0.4 * (50 + 273.15) / ((50 + 273.15) - (temp_c + 273.15)) END AS cop
  FROM weather_hours
), weather_files AS (
  SELECT DISTINCT station, weather_file FROM weather_hours
), sized_hours AS (
  SELECT k.site, k.folder, k.cluster, k.hour_idx, k.heat, p.units, c.cop
  FROM keyed k
  JOIN proj p ON p.site = k.site AND p.topology = k.topology AND p.cluster = k.cluster AND p.horizon = k.horizon
  JOIN stations s ON s.site = k.site
  JOIN weather_files w ON w.station = s.station
   AND w.weather_file = 'try_' || k.climate || '.'
       || CASE k.horizon WHEN 'statusquo' THEN 'p1' WHEN '2035' THEN 'p2' WHEN '2050' THEN 'p3' END || '.csv'
  LEFT JOIN cop c ON c.station = w.station AND c.weather_file = w.weather_file AND c.hour_idx = k.hour_idx
  WHERE p.units > 0
), sized AS (
  SELECT site, folder, cluster, CAST(units AS BIGINT) AS units,
         0.9 * max(CASE WHEN cop IS NOT NULL THEN heat / units / cop END) AS size_kw,
         sum(heat) AS total_kwh, sum(heat) / units AS per_unit_kwh
  FROM sized_hours GROUP BY site, folder, cluster, units
), candidates AS (
  SELECT z.site, z.folder, z.cluster, z.size_kw, s.kw,
         row_number() OVER (PARTITION BY z.site, z.folder, z.cluster ORDER BY abs(z.size_kw - s.kw), s.kw) AS rn
  FROM sized z CROSS JOIN (VALUES (5), (10), (20), (30), (40), (50), (60), (80), (100)) s(kw)
)
SELECT site, folder, cluster, size_kw, CAST(CASE WHEN size_kw IS NOT NULL THEN kw END AS INTEGER) AS catalog_size_kw
FROM candidates WHERE rn = 1
