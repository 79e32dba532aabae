-- Peak hour, peak kWh, annual kWh and full-load hours per site, scenario and demand series.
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
  SELECT site, scenario, 'electricity-' || cls AS name, row_pos AS hour_idx, plug_loads AS kwh FROM rows
  UNION ALL SELECT site, scenario, 'mobility-' || cls, row_pos, emob FROM rows
  UNION ALL SELECT site, scenario, 'heat_' || topology || '-' || cls, row_pos, space_heat + dhw FROM rows
  UNION ALL SELECT site, scenario, 'cool-' || cls, row_pos, space_cool + process_cool FROM rows
), hourly AS (
  SELECT site, scenario, name, CAST(hour_idx AS INTEGER) AS hour_idx,
         CASE WHEN count(*) = count(kwh) THEN sum(kwh) END AS kwh
  FROM long GROUP BY site, scenario, name, hour_idx
), stats AS (
  SELECT site, scenario, name, max(kwh) AS peak_kwh, sum(kwh) AS annual_kwh,
         count(*) FILTER (WHERE kwh IS NULL) AS n_null_hours
  FROM hourly GROUP BY ALL HAVING count(kwh) > 0
), peak AS (
  SELECT h.site, h.scenario, h.name, min(h.hour_idx) AS peak_hour_idx
  FROM hourly h JOIN stats s USING (site, scenario, name) WHERE h.kwh = s.peak_kwh GROUP BY ALL
)
SELECT s.site, s.scenario, s.name, s.peak_kwh, CAST(p.peak_hour_idx AS INTEGER) AS peak_hour_idx, s.annual_kwh,
       CASE WHEN s.peak_kwh > 0 THEN s.annual_kwh / s.peak_kwh END AS full_load_hours,
       CAST(s.n_null_hours AS BIGINT) AS n_null_hours
FROM stats s JOIN peak p USING (site, scenario, name)
