-- Catalogue rows whose German number text reads as a number.
WITH c AS (
  SELECT *, replace(replace(value, '.', ''), ',', '.') AS txt FROM tech_catalog
)
SELECT row_id, technology, size, size_unit, year, parameter, CAST(txt AS DOUBLE) AS value
FROM c WHERE regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
