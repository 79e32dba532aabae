-- Validation report per load file, current version.
WITH latest AS (
  SELECT site, folder, building, max(delivered_at) AS delivered_at FROM building_loads GROUP BY ALL
), cur AS (
  SELECT DISTINCT l.* FROM building_loads l JOIN latest USING (site, folder, building, delivered_at)
), side AS (
  SELECT site, folder, building,
         CASE WHEN json_valid(sidecar_json) THEN json_extract_string(sidecar_json, '$.buildingType') END AS bt
  FROM building_sidecars
), deliveries AS (
  SELECT site, folder, building, count(DISTINCT delivered_at) AS n_deliveries FROM building_loads GROUP BY ALL
), stats AS (
  SELECT site, folder, building, count(*) AS n_rows,
         count(DISTINCT CASE WHEN row_pos BETWEEN 0 AND 8759 THEN row_pos END) AS n_hours,
         count(*) FILTER (WHERE row_pos > 8759 OR row_pos < 0) AS n_beyond,
         sum((plug_loads IS NULL)::INT + (emob IS NULL)::INT + (space_heat IS NULL)::INT + (dhw IS NULL)::INT
             + (space_cool IS NULL)::INT + (process_cool IS NULL)::INT) AS n_null,
         sum(coalesce((plug_loads < 0)::INT, 0) + coalesce((emob < 0)::INT, 0) + coalesce((space_heat < 0)::INT, 0)
             + coalesce((dhw < 0)::INT, 0) + coalesce((space_cool < 0)::INT, 0) + coalesce((process_cool < 0)::INT, 0)) AS n_negative
  FROM cur GROUP BY ALL
)
SELECT s.site, s.folder, s.building, n_rows, n_hours, n_beyond, CAST(n_null AS BIGINT) AS n_null,
       CAST(n_negative AS BIGINT) AS n_negative, n_deliveries,
       side.building IS NOT NULL AS has_sidecar,
       n_hours = 8760 AND n_beyond = 0 AND side.building IS NOT NULL AS ok
FROM stats s JOIN deliveries USING (site, folder, building)
LEFT JOIN (SELECT DISTINCT site, folder, building FROM building_sidecars) side
  ON s.site = side.site AND s.folder = side.folder AND s.building = side.building
