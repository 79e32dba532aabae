-- Capacity and maximum full-load hours of wastewater, canal and geothermal heat pumps.
WITH t AS (
  SELECT DISTINCT ON (site, source_key) * FROM heat_targets WHERE source_key IN ('wastewater', 'canal', 'geothermal')
), y AS (
  SELECT t.*, yr.year,
         CASE WHEN regexp_full_match(replace(trim(power_mw), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(trim(power_mw), ',', '.') AS DOUBLE) * 1000 END AS cap,
         CASE yr.year WHEN 2025 THEN mwh_2025 WHEN 2035 THEN mwh_2035 ELSE mwh_2050 END AS mwh
  FROM t CROSS JOIN (VALUES (2025), (2035), (2050)) yr(year)
)
SELECT site, 'heatpump_' || source_key AS name, CAST(year AS INTEGER) AS year, round_even(cap, 2) AS capacity_potential,
       round_even(mwh * 1000 / nullif(cap, 0), 2) AS full_load_time_max
FROM y
