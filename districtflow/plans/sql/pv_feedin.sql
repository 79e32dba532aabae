-- Roof and facade PV feed-in per site and passing weather file: weight-summed orientation yields.
WITH sun0 AS (
  SELECT station, weather_file, CAST(row_pos AS INTEGER) AS hour_idx, ghi, dhi, temp_c,
         floor(row_pos / 24.0) + 1 AS doy, row_pos % 24 AS hr
  FROM weather_hours
), sun1 AS (
  SELECT *, 2 * pi() * (doy - 1 + (hr - 12) / 24.0) / 365.0 AS g FROM sun0
), sun2 AS (
  SELECT *,
         0.006918 - 0.399912 * cos(g) + 0.070257 * sin(g) - 0.006758 * cos(2 * g) + 0.000907 * sin(2 * g)
           - 0.002697 * cos(3 * g) + 0.00148 * sin(3 * g) AS decl,
         229.18 * (0.000075 + 0.001868 * cos(g) - 0.032077 * sin(g) - 0.014615 * cos(2 * g)
           - 0.040849 * sin(2 * g)) AS eot
  FROM sun1
), sun3 AS (
  SELECT *, radians(15.0 * (hr - 12) + 13.54 + eot / 4.0) AS h FROM sun2
), sun AS (
  SELECT station, weather_file, hour_idx, ghi, dhi, temp_c,
         degrees(acos(least(greatest(sin(radians(52.43)) * sin(decl)
                                     + cos(radians(52.43)) * cos(decl) * cos(h), -1.0), 1.0))) AS zenith,
         180.0 + degrees(atan2(sin(h), cos(h) * sin(radians(52.43)) - tan(decl) * cos(radians(52.43)))) AS sun_az
  FROM sun3
), staged AS (
  SELECT station, weather_file, hour_idx, temp_c, CAST(f.tilt AS INTEGER) AS tilt,
         CAST(f.azimuth AS INTEGER) AS azimuth,
         (CASE WHEN zenith >= 88 OR ((coalesce(ghi, 0)) - (coalesce(ghi, 0) * coalesce(greatest(CASE WHEN ghi <> 0 THEN dhi / ghi END, 0.0), 0.0))) / cos(radians(zenith)) < 0 THEN 0.0 ELSE ((coalesce(ghi, 0)) - (coalesce(ghi, 0) * coalesce(greatest(CASE WHEN ghi <> 0 THEN dhi / ghi END, 0.0), 0.0))) / cos(radians(zenith)) END) * greatest(cos(radians(zenith)) * cos(radians(f.tilt)) + sin(radians(zenith)) * sin(radians(f.tilt)) * cos(radians(sun_az - f.azimuth)), 0.0) + (coalesce(ghi, 0) * coalesce(greatest(CASE WHEN ghi <> 0 THEN dhi / ghi END, 0.0), 0.0)) * (1 + cos(radians(f.tilt))) / 2 + (coalesce(ghi, 0)) * 0.25 * (1 - cos(radians(f.tilt))) / 2 AS e
  FROM sun CROSS JOIN (VALUES (30, 90), (30, 135), (30, 180), (30, 225), (30, 270), (90, 90), (90, 135), (90, 180), (90, 225), (90, 270)) f(tilt, azimuth)
), terms AS (
  SELECT *, e / 1000.0 AS gg, CASE WHEN e > 0 THEN ln(e / 1000.0) END AS lg, temp_c + 0.035 * e - 25.0 AS tt
  FROM staged
), yields AS (
SELECT station, weather_file, hour_idx, tilt, azimuth,
       CASE WHEN temp_c IS NULL THEN NULL WHEN e <= 0 THEN 0.0
            ELSE least(greatest(gg * (1 - 0.017162 * lg - 0.040289 * lg * lg
                                      + tt * (-0.004681 + 0.000148 * lg + 0.000169 * lg * lg)
                                      + 0.000005 * tt * tt), 0.0), 1.0) * (1 - 0.10) END AS output_per_w
FROM terms
), quality AS (
  SELECT station, weather_file FROM weather_hours GROUP BY ALL
  HAVING count(*) FILTER (WHERE dhi < 0) < 0.05 * count(*) AND count(*) = 8760
), w AS (
  SELECT DISTINCT site, technology, tilt, azimuth, weight FROM pv_weights
), stations AS (
  SELECT DISTINCT site, station FROM building_stock
), known AS (
  SELECT w.*, s.station FROM w JOIN stations s USING (site)
  WHERE (w.tilt, w.azimuth) IN (SELECT t, a FROM (VALUES (30, 90), (30, 135), (30, 180), (30, 225), (30, 270),
                                                        (90, 90), (90, 135), (90, 180), (90, 225), (90, 270)) o(t, a))
), contrib AS (
  SELECT k.site, k.technology, y.weather_file, y.hour_idx, k.weight * y.output_per_w AS part
  FROM known k JOIN yields y ON y.station = k.station AND y.tilt = k.tilt AND y.azimuth = k.azimuth
  JOIN quality q ON q.station = y.station AND q.weather_file = y.weather_file
), sums AS (
  SELECT site, technology, weather_file, hour_idx, CASE WHEN count(*) = count(part) THEN sum(part) END AS value
  FROM contrib GROUP BY ALL
), hours AS (
  SELECT DISTINCT h.station, h.weather_file, h.row_pos AS hour_idx
  FROM weather_hours h JOIN quality q USING (station, weather_file)
), spine AS (
  SELECT t.site, t.technology, h.weather_file, h.hour_idx
  FROM (SELECT DISTINCT site, technology FROM w) t JOIN stations s USING (site) JOIN hours h USING (station)
)
SELECT p.site, p.technology, p.weather_file, CAST(p.hour_idx AS INTEGER) AS hour_idx,
       CASE WHEN (p.site, p.technology) NOT IN (SELECT site, technology FROM known) THEN 0.0 ELSE s.value END AS value
FROM spine p LEFT JOIN sums s USING (site, technology, weather_file, hour_idx)
