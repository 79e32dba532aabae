-- One catalogue value per scenario year, model component and parameter: latest source year, then largest row.
WITH c AS (
  SELECT *, replace(replace(value, '.', ''), ',', '.') AS txt FROM tech_catalog
), clean AS (
SELECT row_id, technology, size, size_unit, year, parameter, CAST(txt AS DOUBLE) AS value
FROM c WHERE regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
), caps AS (
  SELECT technology, size, year,
         arg_min(CASE WHEN size_unit = 'MWth' THEN value * 1000.0 ELSE value END, row_id) AS capacity
  FROM clean WHERE parameter = 'Thermische Leistung' GROUP BY ALL
), norm AS (
  SELECT row_id, technology, size, size_unit, year, parameter,
         CASE WHEN contains(parameter, 'Wirkungsgrad thermisch') OR contains(parameter, 'Wirkungsgrad elektrisch')
                THEN value / 100.0
              WHEN contains(parameter, 'Jährliche Fixkosten O&M')
                THEN CASE WHEN coalesce(k.capacity, 1.0) <> 0 THEN value / coalesce(k.capacity, 1.0) END
              ELSE value END AS value
  FROM clean LEFT JOIN caps k USING (technology, size, year)
), extra AS (
  SELECT technology, size, year, arg_min(value, row_id) AS extra
  FROM norm WHERE trim(parameter) = 'Zusätzliche Kosten' GROUP BY ALL
), surch AS (
SELECT row_id, technology, size, size_unit, year, parameter,
       CASE WHEN parameter = 'Spezifische Investitionskosten' AND e.extra IS NOT NULL THEN value + e.extra
            ELSE value END AS value
FROM norm LEFT JOIN extra e USING (technology, size, year)
), coef AS (
  SELECT technology,
         arg_min(value, row_id) FILTER (WHERE parameter = 'Parameter a' AND year = '2025') AS a25,
         arg_min(value, row_id) FILTER (WHERE parameter = 'Parameter a' AND year = '2030') AS a30,
         arg_min(value, row_id) FILTER (WHERE parameter = 'Parameter a' AND year = '2040') AS a40,
         arg_min(value, row_id) FILTER (WHERE parameter = 'Parameter b' AND year = '2025') AS b25,
         arg_min(value, row_id) FILTER (WHERE parameter = 'Parameter b' AND year = '2030') AS b30,
         arg_min(value, row_id) FILTER (WHERE parameter = 'Parameter b' AND year = '2040') AS b40
  FROM surch GROUP BY technology
), curves AS (
  SELECT * FROM coef
  WHERE a25 IS NOT NULL AND a30 IS NOT NULL AND a40 IS NOT NULL AND b25 IS NOT NULL AND b30 IS NOT NULL AND b40 IS NOT NULL
), capacity_rows AS (
  SELECT s.row_id AS source_row_id, s.technology, s.size, s.size_unit, s.year AS source_year,
         CASE WHEN s.size_unit = 'MWth' THEN s.value * 1000.0 ELSE s.value END AS kw, c.*
  FROM surch s JOIN curves c USING (technology) WHERE s.parameter = 'Thermische Leistung'
), costs AS (
  SELECT *, a25 * pow(kw, b25) AS c25, a30 * pow(kw, b30) AS c30, a40 * pow(kw, b40) AS c40 FROM capacity_rows
), forecast AS (
SELECT source_row_id, technology, size, size_unit, '2035' AS year, source_year,
       'Spezifische Investitionskosten' AS parameter,
       CASE WHEN kw <> 0 THEN (c30 + (c40 - c30) * 0.5) / kw END AS value
FROM costs
UNION ALL
SELECT source_row_id, technology, size, size_unit, '2050', source_year, 'Spezifische Investitionskosten',
       CASE WHEN kw <> 0 THEN c40 / kw END
FROM costs
), carried AS (
  SELECT s.row_id AS source_row_id, s.technology, s.size, s.size_unit, y.year, s.year AS source_year, s.parameter, s.value
  FROM surch s CROSS JOIN (VALUES ('2035'), ('2050')) y(year)
  WHERE s.technology IN (SELECT technology FROM curves)
    AND s.parameter IN ('Wirkungsgrad thermisch', 'Wirkungsgrad elektrisch', 'Lebensdauer',
                        'Jährliche Fixkosten O&M', 'Variable Kosten O&M')
), components(entry, name) AS (VALUES
  ('AbwaermeWP_zentral_2', 'heatpump_office'), ('AbwaermeWP_zentral_10', 'heatpump_nt'),
  ('AbwaermeWP_zentral_20', 'heatpump_mt'), ('BHKW_zentral_0,3', 'bhkw'),
  ('Tiefengeothermie_ab400_direkt_zentral_10', 'heatpump_geothermal'), ('AbwasserWP_zentral_10', 'heatpump_wastewater'),
  ('GewaesserWP_zentral_10', 'heatpump_canal'), ('Solarthermie_flach_dezentral_10', 'heat_decentral-solarthermal')
), names(parameter, var_name) AS (VALUES
  ('Spezifische Investitionskosten', 'capacity_cost_overnight'), ('Wirkungsgrad thermisch', 'thermal_efficiency'),
  ('Wirkungsgrad elektrisch', 'electric_efficiency'), ('Lebensdauer', 'lifetime'),
  ('Jährliche Fixkosten O&M', 'fixom_cost'), ('Variable Kosten O&M', 'marginal_cost')
), all_rows AS (
  SELECT row_id AS source_row_id, technology, size, year, year AS source_year, parameter, value, 'catalog' AS origin
  FROM surch
  UNION ALL SELECT source_row_id, technology, size, year, source_year, parameter, value, 'forecast' FROM forecast
  UNION ALL SELECT source_row_id, technology, size, year, source_year, parameter, value, 'carried' FROM carried
), mapped AS (
SELECT r.source_row_id, 'scenario_' || r.year AS scenario, r.origin, r.source_year, c.name, n.var_name,
       r.value AS var_value
FROM all_rows r JOIN components c ON c.entry = concat_ws('_', r.technology, r.size)
JOIN names n USING (parameter)
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY scenario, name, var_name
           ORDER BY TRY_CAST(source_year AS INTEGER) DESC NULLS LAST, source_year DESC NULLS LAST,
                    source_row_id DESC) AS rn
  FROM mapped
)
SELECT scenario, name, var_name, var_value, source_year, source_row_id FROM ranked WHERE rn = 1
