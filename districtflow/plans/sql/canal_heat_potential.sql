-- Usable river heat per gauge and year from mean temperature and flow, and its mean over years.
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
), yearly AS (
  SELECT gauge, CAST(year(ts) AS INTEGER) AS year,
         avg(value) FILTER (WHERE metric = 'temperature') AS t_mean, avg(value) FILTER (WHERE metric = 'flow') AS v_mean
  FROM parsed WHERE value IS NOT NULL GROUP BY ALL
), props AS (
  SELECT *, CASE WHEN t_mean <= 0 THEN 999.84 WHEN t_mean <= 10 THEN 999.84 + (999.7 - 999.84) * (t_mean - 0) / (10 - 0) WHEN t_mean <= 20 THEN 999.7 + (998.21 - 999.7) * (t_mean - 10) / (20 - 10) WHEN t_mean <= 30 THEN 998.21 + (995.65 - 998.21) * (t_mean - 20) / (30 - 20) WHEN t_mean <= 40 THEN 995.65 + (992.22 - 995.65) * (t_mean - 30) / (40 - 30) ELSE 992.22 END AS rho,
         CASE WHEN t_mean <= 0 THEN 4219 WHEN t_mean <= 10 THEN 4219 + (4195 - 4219) * (t_mean - 0) / (10 - 0) WHEN t_mean <= 20 THEN 4195 + (4184 - 4195) * (t_mean - 10) / (20 - 10) WHEN t_mean <= 30 THEN 4184 + (4180 - 4184) * (t_mean - 20) / (30 - 20) WHEN t_mean <= 40 THEN 4180 + (4179 - 4180) * (t_mean - 30) / (40 - 30) ELSE 4179 END AS cp
  FROM yearly WHERE t_mean IS NOT NULL AND v_mean IS NOT NULL
), potential AS (
  SELECT *, rho * cp * v_mean * 3 / 1e6 AS potential_mw FROM props
)
SELECT gauge, year, t_mean, v_mean, rho, cp, potential_mw,
       round_even(avg(potential_mw) OVER (PARTITION BY gauge), 0) AS mean_mw
FROM potential
