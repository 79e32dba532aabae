-- Hourly means of the parsed gauge readings per gauge, metric and clock hour with at least one reading.
WITH typed AS (
  SELECT gauge, metric, received_at,
         CASE WHEN regexp_full_match(datum, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(datum, '%d.%m.%Y %H:%M')
              WHEN regexp_full_match(datum, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(datum, '%d.%m.%Y') END AS ts,
         CASE WHEN regexp_full_match(replace(trim(value_text), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(trim(value_text), ',', '.') AS DOUBLE) END AS value
  FROM gauge_readings
), parsed AS (
  SELECT gauge, metric, CAST(ts AS TIMESTAMP) AS ts,
         arg_max_null(value, (received_at, value IS NOT NULL, value)) AS value, max(received_at) AS received_at
  FROM typed WHERE ts IS NOT NULL GROUP BY gauge, metric, ts
)
SELECT gauge, metric, date_trunc('hour', ts) AS hour_start, avg(value) AS value, count(value) AS n_values
FROM parsed GROUP BY ALL
