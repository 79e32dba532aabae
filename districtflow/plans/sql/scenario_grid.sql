-- Dated weather files of each station crossed with the three topologies.
WITH f AS (
  SELECT DISTINCT station, weather_file, string_split(regexp_replace(weather_file, '\.csv$', ''), '.') AS parts
  FROM weather_hours
), d AS (
  SELECT station, weather_file, parts[2] AS period, substr(parts[1], 5) AS climate FROM f WHERE parts[2] IN ('p1', 'p2', 'p3')
)
SELECT station, weather_file, climate, period,
       CASE period WHEN 'p1' THEN 'statusquo' WHEN 'p2' THEN '2035' ELSE '2050' END AS horizon, t.topology, t.sim_topology,
       CASE period WHEN 'p1' THEN 'statusquo' WHEN 'p2' THEN '2035' ELSE '2050' END || '_' || climate || '_' || t.topology AS scenario_name
FROM d CROSS JOIN (VALUES ('central', 'central'), ('decentral', 'decentral'), ('low_temp_central', 'lt-central')) t(topology, sim_topology)
