-- Four carrier demands per current load-file hour (files with a sidecar; incomplete files kept).
WITH latest AS (
  SELECT site, folder, building, max(delivered_at) AS delivered_at FROM building_loads GROUP BY ALL
), cur AS (
  SELECT DISTINCT l.* FROM building_loads l JOIN latest USING (site, folder, building, delivered_at)
), side AS (
  SELECT site, folder, building,
         CASE WHEN json_valid(sidecar_json) THEN json_extract_string(sidecar_json, '$.buildingType') END AS bt
  FROM building_sidecars
), rows AS (
  SELECT c.*, CASE WHEN s.bt = 'residential' THEN 'residential' ELSE 'non_residential' END AS cls,
         split_part(folder, '_', 1) || '_' || split_part(folder, '_', 2) || '_' || split_part(folder, '_', 3) AS scenario,
         array_to_string(string_split(folder, '_')[4:], '_') AS topology
  FROM cur c JOIN side s USING (site, folder, building)
  WHERE row_pos BETWEEN 0 AND 8759
)
SELECT site, scenario, topology, building, row_pos AS hour_idx, 'electricity-' || cls AS name, plug_loads AS kwh FROM rows
UNION ALL SELECT site, scenario, topology, building, row_pos, 'mobility-' || cls, emob FROM rows
UNION ALL SELECT site, scenario, topology, building, row_pos, 'heat_' || topology || '-' || cls, space_heat + dhw FROM rows
UNION ALL SELECT site, scenario, topology, building, row_pos, 'cool-' || cls, space_cool + process_cool FROM rows
