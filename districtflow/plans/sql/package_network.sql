WITH latest AS (
    SELECT * FROM model_components QUALIFY row_number() OVER (PARTITION BY site, name ORDER BY row_id DESC) = 1
), ends AS (
    SELECT site, name, 'bus' AS role, element_group, component,
           CASE WHEN component IN ('load', 'excess') THEN 'in' WHEN component = 'storage' THEN 'both' ELSE 'out' END AS direction, bus
    FROM latest WHERE component IN ('load', 'excess', 'storage', 'volatile', 'shortage')
    UNION ALL
    SELECT site, name, 'from_bus', element_group, component, 'in', from_bus FROM latest WHERE component IN ('conversion', 'heatpump', 'flh_heatpump')
    UNION ALL
    SELECT site, name, 'to_bus', element_group, component, 'out', to_bus FROM latest WHERE component IN ('conversion', 'heatpump', 'flh_heatpump')
    UNION ALL
    SELECT site, name, 'fuel_bus', element_group, component, 'in', fuel_bus FROM latest WHERE component = 'backpressure'
    UNION ALL
    SELECT site, name, 'electricity_bus', element_group, component, 'out', electricity_bus FROM latest WHERE component = 'backpressure'
    UNION ALL
    SELECT site, name, 'heat_bus', element_group, component, 'out', heat_bus FROM latest WHERE component = 'backpressure'
), counted AS (
    SELECT e.site, e.name, e.role,
           count(*) FILTER (WHERE o.direction = 'in') AS takers, count(*) FILTER (WHERE o.direction = 'out') AS givers
    FROM ends e LEFT JOIN ends o ON o.site = e.site AND o.bus = e.bus AND o.name <> e.name
    GROUP BY ALL
)
SELECT e.*, CASE
    WHEN coalesce(bus, '') = '' THEN 'open'
    WHEN direction <> 'out' AND givers = 0 OR direction <> 'in' AND takers = 0 THEN 'dead_end'
    ELSE 'ok' END AS status
FROM ends e JOIN counted USING (site, name, role)
