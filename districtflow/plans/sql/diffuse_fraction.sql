-- Share of diffuse in global irradiance per weather hour.
SELECT station, weather_file, row_pos AS hour_idx,
       CASE WHEN ghi IS NULL OR dhi IS NULL OR ghi = 0 OR dhi / ghi < 0 THEN 0.0 ELSE dhi / ghi END AS diffuse_fraction
FROM weather_hours
