-- Longest stock cluster name of the same site that begins each load file's building name.
WITH f AS (
  SELECT DISTINCT site, folder, building FROM building_loads
), c AS (
  SELECT DISTINCT site, cluster FROM building_stock
), m AS (
  SELECT f.site, f.folder, f.building, c.cluster,
         row_number() OVER (PARTITION BY f.site, f.folder, f.building ORDER BY length(c.cluster) DESC) AS rn
  FROM f JOIN c ON f.site = c.site AND starts_with(f.building, c.cluster)
)
SELECT site, folder, building, cluster, starts_with(substr(building, length(cluster) + 1), '_new') AS is_new
FROM m WHERE rn = 1
