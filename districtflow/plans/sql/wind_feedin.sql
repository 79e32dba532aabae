-- Hourly turbine output per rated power from each turbine's sampled curve, 0 outside the curve.
WITH hub AS (
  SELECT station, weather_file, row_pos AS hour_idx,
         wind_ms * ln(60 / 0.03) / ln(10 / 0.03) * ln((40 - 16.57) / 0.091) / ln((60 - 16.57) / 0.091) AS hub_ms
  FROM weather_hours
), pts AS (
  SELECT DISTINCT turbine, wind_ms, power_kw FROM power_curves
), rated AS (
  SELECT turbine, max(power_kw) AS rated_kw FROM pts GROUP BY ALL
), segs AS (
  SELECT turbine, wind_ms AS v0, power_kw AS p0, lead(wind_ms) OVER w AS v1, lead(power_kw) OVER w AS p1
  FROM pts WINDOW w AS (PARTITION BY turbine ORDER BY wind_ms)
), grid AS (
  SELECT h.*, r.turbine, r.rated_kw FROM hub h CROSS JOIN rated r
), powered AS (
  SELECT g.station, g.weather_file, g.turbine, g.hour_idx, g.hub_ms, g.rated_kw,
         CASE WHEN s.v0 IS NULL THEN 0.0
              WHEN s.v1 IS NULL THEN s.p0
              ELSE s.p0 + (s.p1 - s.p0) * ((g.hub_ms - s.v0) / (s.v1 - s.v0)) END AS power
  FROM grid g LEFT JOIN segs s
    ON s.turbine = g.turbine
   AND ((g.hub_ms >= s.v0 AND g.hub_ms < s.v1) OR (s.v1 IS NULL AND g.hub_ms = s.v0))
)
SELECT station, weather_file, turbine, CAST(hour_idx AS INTEGER) AS hour_idx,
       CASE WHEN hub_ms IS NOT NULL AND rated_kw <> 0 THEN round(power / rated_kw, 7) END AS value
FROM powered
