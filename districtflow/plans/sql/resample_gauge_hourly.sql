-- Hourly means on a one-year axis from each series' first observed hour.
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
), starts AS (
  SELECT gauge, metric, date_trunc('hour', min(ts)) AS start FROM parsed GROUP BY ALL
), means AS (
  SELECT p.gauge, p.metric, CAST(date_diff('hour', s.start, p.ts) AS INTEGER) AS hour_idx,
         avg(value) AS value, count(value) AS n
  FROM parsed p JOIN starts s USING (gauge, metric) GROUP BY ALL
)
SELECT s.gauge, s.metric, CAST(h.i AS INTEGER) AS hour_idx, s.start + to_hours(h.i) AS hour_start, m.value, coalesce(m.n, 0) AS n
FROM starts s CROSS JOIN range(0, 8760) h(i)
LEFT JOIN means m ON m.gauge = s.gauge AND m.metric = s.metric AND m.hour_idx = h.i
