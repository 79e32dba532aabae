WITH RECURSIVE latest AS (
    SELECT * FROM model_components QUALIFY row_number() OVER (PARTITION BY site, name ORDER BY row_id DESC) = 1
), steps AS (
    SELECT site, from_bus AS source, to_bus AS target FROM latest WHERE component IN ('conversion', 'heatpump', 'flh_heatpump')
    UNION
    SELECT site, fuel_bus, unnest([electricity_bus, heat_bus]) FROM latest WHERE component = 'backpressure'
), reached AS (
    SELECT site, bus, name AS supply, 0 AS n FROM latest WHERE component IN ('volatile', 'shortage') AND bus <> ''
    UNION
    SELECT r.site, s.target, r.supply, r.n + 1 FROM reached r JOIN steps s ON s.site = r.site AND s.source = r.bus
    WHERE s.target <> '' AND r.n < 30
), served AS (
    SELECT site, bus, list_sort(list(DISTINCT supply)) AS supplies, min(n) AS n_steps FROM reached GROUP BY ALL
)
SELECT l.site, l.name, l.bus, supplies IS NOT NULL AS supplied, n_steps, coalesce(supplies, []) AS supplies
FROM latest l LEFT JOIN served USING (site, bus) WHERE component = 'load'
