WITH rows AS (
    SELECT DISTINCT site, folder, building, delivered_at, row_pos, plug_loads, emob, space_heat, dhw, space_cool, process_cool FROM building_loads
), deliveries AS (
    SELECT *, lag(delivered_at) OVER (PARTITION BY site, folder, building ORDER BY delivered_at) AS before,
           row_number() OVER (PARTITION BY site, folder, building ORDER BY delivered_at)::INT AS delivery_no
    FROM (SELECT site, folder, building, delivered_at, count(*) AS n_rows FROM rows GROUP BY ALL)
), matched AS (
    SELECT d.site, d.folder, d.building, d.delivered_at, count(*) AS n_same,
           count(*) FILTER (WHERE (n.plug_loads, n.emob, n.space_heat, n.dhw, n.space_cool, n.process_cool) IS DISTINCT FROM
                                  (o.plug_loads, o.emob, o.space_heat, o.dhw, o.space_cool, o.process_cool)) AS n_changed
    FROM deliveries d JOIN rows n USING (site, folder, building, delivered_at)
    JOIN rows o ON o.site = d.site AND o.folder = d.folder AND o.building = d.building AND o.delivered_at = d.before AND o.row_pos = n.row_pos
    GROUP BY ALL
)
SELECT d.site, d.folder, d.building, d.delivered_at, d.delivery_no, d.n_rows, d.n_rows - coalesce(n_same, 0) AS n_added,
       coalesce(b.n_rows, 0) - coalesce(n_same, 0) AS n_removed, coalesce(n_changed, 0) AS n_changed
FROM deliveries d LEFT JOIN matched USING (site, folder, building, delivered_at)
LEFT JOIN deliveries b ON b.site = d.site AND b.folder = d.folder AND b.building = d.building AND b.delivered_at = d.before
