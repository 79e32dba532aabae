-- Specific investment cost plus the entry's first additional-cost value.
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
)
SELECT row_id, technology, size, size_unit, year, parameter,
       CASE WHEN parameter = 'Spezifische Investitionskosten' AND e.extra IS NOT NULL THEN value + e.extra
            ELSE value END AS value
FROM norm LEFT JOIN extra e USING (technology, size, year)
