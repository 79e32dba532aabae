-- Year of each weather file from its period token.
WITH f AS (
  SELECT DISTINCT station, weather_file, regexp_split_to_array(weather_file, '[._]') AS tokens FROM weather_hours
), p AS (
  SELECT station, weather_file,
         CASE WHEN list_contains(tokens, 'p1') THEN 'p1' WHEN list_contains(tokens, 'p2') THEN 'p2'
              WHEN list_contains(tokens, 'p3') THEN 'p3' WHEN list_contains(tokens, 'reference') THEN 'reference' END AS period
  FROM f
)
SELECT station, weather_file, period,
       CAST(CASE period WHEN 'p1' THEN 2020 WHEN 'p2' THEN 2035 WHEN 'p3' THEN 2050 WHEN 'reference' THEN 2011 END AS INTEGER) AS year,
       CASE WHEN period IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM p
