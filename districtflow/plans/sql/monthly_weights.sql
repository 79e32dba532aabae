-- Month shares of each source's twelve monthly values.
WITH m AS (
  SELECT source_id, monthly_kw, list_sum(monthly_kw) AS total,
         list_count(monthly_kw) AS n_valid, len(monthly_kw) AS n
  FROM heat_sources
)
SELECT source_id, CAST(i AS INTEGER) AS month,
       CASE WHEN n_valid < n THEN NULL WHEN total = 0 THEN 1.0 / 12 ELSE monthly_kw[i] / total END AS weight
FROM m, range(1, 13) r(i)
