-- Every load file or sidecar key, where it occurs, and the building type its sidecar states.
WITH l AS (
  SELECT DISTINCT site, folder, building FROM building_loads
), s AS (
  SELECT DISTINCT site, folder, building,
         CASE WHEN json_valid(sidecar_json) THEN json_type(sidecar_json) = 'OBJECT' ELSE false END AS parse_ok,
         sidecar_json
  FROM building_sidecars
), both_sides AS (
  SELECT coalesce(l.site, s.site) AS site, coalesce(l.folder, s.folder) AS folder,
         coalesce(l.building, s.building) AS building,
         l.site IS NOT NULL AS has_loads, s.site IS NOT NULL AS has_sidecar, s.parse_ok,
         CASE WHEN s.parse_ok THEN json_extract_string(s.sidecar_json, '$.buildingType') END AS building_type
  FROM l FULL OUTER JOIN s ON l.site = s.site AND l.folder = s.folder AND l.building = s.building
)
SELECT site, folder, building, has_loads, has_sidecar, parse_ok, building_type,
       coalesce(building_type = 'residential', false) AS is_residential, has_loads <> has_sidecar AS orphan
FROM both_sides
