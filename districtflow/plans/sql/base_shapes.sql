-- Heat and cool base shapes: the residential and non-residential profiles added and renormalised.
WITH latest AS (
  SELECT site, folder, building, max(delivered_at) AS delivered_at FROM building_loads GROUP BY ALL
), cur AS (
  SELECT DISTINCT l.* FROM building_loads l JOIN latest USING (site, folder, building, delivered_at)
), side AS (
  SELECT site, folder, building,
         CASE WHEN json_valid(sidecar_json) THEN json_extract_string(sidecar_json, '$.buildingType') END AS bt
  FROM building_sidecars
), complete AS (
  SELECT site, folder, building FROM cur WHERE row_pos BETWEEN 0 AND 8759
  GROUP BY ALL HAVING count(DISTINCT row_pos) = 8760
), rows AS (
  SELECT c.*, CASE WHEN s.bt = 'residential' THEN 'residential' ELSE 'non_residential' END AS cls,
         split_part(folder, '_', 1) AS horizon,
         split_part(folder, '_', 1) || '_' || split_part(folder, '_', 2) || '_' || split_part(folder, '_', 3) AS scenario,
         array_to_string(string_split(folder, '_')[4:], '_') AS topology
  FROM cur c JOIN complete USING (site, folder, building) JOIN side s USING (site, folder, building)
  WHERE row_pos BETWEEN 0 AND 8759
), long AS (
  SELECT site, scenario, horizon, 'electricity-' || cls AS name, row_pos AS hour_idx, plug_loads AS kwh FROM rows
  UNION ALL SELECT site, scenario, horizon, 'mobility-' || cls, row_pos, emob FROM rows
  UNION ALL SELECT site, scenario, horizon, 'heat_' || topology || '-' || cls, row_pos, space_heat + dhw FROM rows
  UNION ALL SELECT site, scenario, horizon, 'cool-' || cls, row_pos, space_cool + process_cool FROM rows
), hourly AS (
  SELECT site, scenario, any_value(horizon) AS horizon, name, hour_idx,
         CASE WHEN count(*) = count(kwh) THEN sum(kwh) END AS kwh
  FROM long GROUP BY site, scenario, name, hour_idx
), prof AS (
SELECT site, scenario, name, CAST(hour_idx AS INTEGER) AS hour_idx,
       make_timestamp(CASE WHEN horizon = 'statusquo' THEN 2025 ELSE CAST(horizon AS INTEGER) END, 1, 1, 0, 0, 0)
         + to_hours(hour_idx) AS ts,
       kwh,
       kwh / nullif(sum(kwh) OVER (PARTITION BY site, scenario, name), 0) AS share
FROM hourly
), mapping(name, shape) AS (VALUES
  ('heat_central-residential', 'heat'), ('heat_central-non_residential', 'heat'),
  ('cool-residential', 'cool'), ('cool-non_residential', 'cool')
), sums AS (
  SELECT site, scenario, shape, hour_idx, sum(coalesce(share, 0)) AS v
  FROM prof JOIN mapping USING (name) GROUP BY ALL
), grid AS (
  SELECT k.site, k.scenario, s.shape, CAST(h.i AS INTEGER) AS hour_idx
  FROM (SELECT DISTINCT site, scenario FROM prof) k
  CROSS JOIN (VALUES ('heat'), ('cool')) s(shape) CROSS JOIN range(0, 8760) h(i)
), filled AS (
  SELECT g.*, coalesce(s.v, 0) AS v FROM grid g LEFT JOIN sums s USING (site, scenario, shape, hour_idx)
)
SELECT site, scenario, shape, hour_idx,
       CASE WHEN sum(v) OVER w <> 0 THEN v / sum(v) OVER w END AS share
FROM filled WINDOW w AS (PARTITION BY site, scenario, shape)
