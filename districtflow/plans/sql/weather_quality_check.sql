-- Weather file passes with strictly fewer than 5 % negative-DHI hours and 8760 rows.
SELECT station, weather_file, count(*) AS n_rows, count(*) FILTER (WHERE dhi < 0) AS n_negative,
       count(*) FILTER (WHERE ghi IS NULL OR dhi IS NULL OR temp_c IS NULL OR wind_ms IS NULL) AS n_null,
       count(*) FILTER (WHERE dhi < 0) < 0.05 * count(*) AND count(*) = 8760 AS ok
FROM weather_hours GROUP BY ALL
