-- Sector and relative sector growth of each distinct cluster name.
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
)
SELECT cluster, sector, growth FROM growth
