-- Non-investment parameters of technologies with cost curves, copied to 2035 and 2050.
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
), carried AS (
  SELECT s.row_id AS source_row_id, s.technology, s.size, s.size_unit, y.year, s.year AS source_year, s.parameter, s.value
  FROM surch s CROSS JOIN (VALUES ('2035'), ('2050')) y(year)
  WHERE s.technology IN (SELECT technology FROM curves)
    AND s.parameter IN ('Wirkungsgrad thermisch', 'Wirkungsgrad elektrisch', 'Lebensdauer',
                        'Jährliche Fixkosten O&M', 'Variable Kosten O&M')
)
SELECT * FROM carried
