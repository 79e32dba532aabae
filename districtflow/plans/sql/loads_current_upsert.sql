-- Current load table: per file, the rows of its latest delivery, identical rows once.
WITH latest AS (
  SELECT site, folder, building, max(delivered_at) AS delivered_at FROM building_loads GROUP BY ALL
)
SELECT DISTINCT l.site, l.folder, l.building, l.row_pos, l.plug_loads, l.emob, l.space_heat, l.dhw, l.space_cool,
       l.process_cool, l.delivered_at
FROM building_loads l JOIN latest USING (site, folder, building, delivered_at)
