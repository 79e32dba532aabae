-- Horizon, climate, topology, scenario and year of every load folder.
SELECT folder, split_part(folder, '_', 1) AS horizon,
       split_part(folder, '_', 2) || '_' || split_part(folder, '_', 3) AS climate,
       array_to_string(string_split(folder, '_')[4:], '_') AS topology,
       split_part(folder, '_', 1) || '_' || split_part(folder, '_', 2) || '_' || split_part(folder, '_', 3) AS scenario,
       CASE WHEN split_part(folder, '_', 1) = 'statusquo' THEN 2025 ELSE TRY_CAST(split_part(folder, '_', 1) AS INTEGER) END AS year
FROM (SELECT DISTINCT folder FROM building_loads)
