-- Flat-plate collector efficiency and heat yield per square metre for every weather hour (inlet 50 °C).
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
), means AS (
  SELECT station, weather_file, avg(temp_c) AS t_mean FROM weather_hours GROUP BY ALL
), staged AS (
  SELECT s.station, s.weather_file, s.hour_idx, s.temp_c,
         (CASE WHEN zenith >= 88 OR ((coalesce(ghi, 0)) - (coalesce(dhi, 0))) / cos(radians(zenith)) < 0 THEN 0.0 ELSE ((coalesce(ghi, 0)) - (coalesce(dhi, 0))) / cos(radians(zenith)) END) * greatest(cos(radians(zenith)) * cos(radians(0)) + sin(radians(zenith)) * sin(radians(0)) * cos(radians(sun_az - 180)), 0.0) + (coalesce(dhi, 0)) * (1 + cos(radians(0))) / 2 + (coalesce(ghi, 0)) * 0.25 * (1 - cos(radians(0))) / 2 AS irradiance,
         50.0 + (50.0 - m.t_mean) - s.temp_c AS delta_t
  FROM sun s JOIN means m USING (station, weather_file)
), eff AS (
  SELECT *, CASE WHEN temp_c IS NULL THEN NULL
                 WHEN irradiance > 0 THEN greatest(0.0, 0.718 - 3.89 * delta_t / irradiance
                                                         - 0.018 * pow(delta_t, 2) / irradiance)
                 ELSE 0.0 END AS eta
  FROM staged
)
SELECT station, weather_file, hour_idx, irradiance, delta_t, eta, eta * irradiance AS power_w_m2 FROM eff
