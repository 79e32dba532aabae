-- Annual demand per site, scenario and series; zero for series seen only in other scenarios of the site.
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
         split_part(folder, '_', 1) || '_' || split_part(folder, '_', 2) || '_' || split_part(folder, '_', 3) AS scenario,
         array_to_string(string_split(folder, '_')[4:], '_') AS topology
  FROM cur c JOIN complete USING (site, folder, building) JOIN side s USING (site, folder, building)
  WHERE row_pos BETWEEN 0 AND 8759
), long AS (
  SELECT site, scenario, 'electricity-' || cls AS name, plug_loads AS kwh FROM rows
  UNION ALL SELECT site, scenario, 'mobility-' || cls, emob FROM rows
  UNION ALL SELECT site, scenario, 'heat_' || topology || '-' || cls, space_heat + dhw FROM rows
  UNION ALL SELECT site, scenario, 'cool-' || cls, space_cool + process_cool FROM rows
), totals AS (
  SELECT site, scenario, name, coalesce(sum(kwh), 0) AS amount FROM long GROUP BY ALL
), grid AS (
  SELECT DISTINCT a.site, a.scenario, b.name FROM totals a JOIN totals b ON a.site = b.site
)
SELECT g.site, g.scenario, g.name || '-demand' AS name, coalesce(t.amount, 0) AS amount
FROM grid g LEFT JOIN totals t USING (site, scenario, name)
