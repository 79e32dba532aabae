-- Hourly heat-pump COP (sink 88 °C, grade 0.4) of the six waste-heat sources per gauge and target year.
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
), resampled AS (
SELECT s.gauge, s.metric, CAST(h.i AS INTEGER) AS hour_idx, s.start + to_hours(h.i) AS hour_start, m.value, coalesce(m.n, 0) AS n
FROM starts s CROSS JOIN range(0, 8760) h(i)
LEFT JOIN means m ON m.gauge = s.gauge AND m.metric = s.metric AND m.hour_idx = h.i
), gauges AS (
  SELECT DISTINCT gauge FROM gauge_readings WHERE metric = 'temperature'
), grid AS (
  SELECT g.gauge, y.year, c.component, CAST(h.i AS INTEGER) AS hour_idx,
         make_timestamp(y.year, 1, 1, 0, 0, 0) + to_hours(h.i) AS ts
  FROM gauges g CROSS JOIN (VALUES (2025), (2035), (2050)) y(year)
  CROSS JOIN (VALUES ('heatpump_office'), ('heatpump_mt'), ('heatpump_nt'), ('heatpump_geothermal'),
                     ('heatpump_wastewater'), ('heatpump_canal')) c(component)
  CROSS JOIN range(0, 8760) h(i)
), temps AS (
  SELECT g.gauge, CAST(g.year AS INTEGER) AS year, g.component, g.hour_idx, g.ts,
         CASE g.component WHEN 'heatpump_office' THEN 45.0 WHEN 'heatpump_mt' THEN 59.0 WHEN 'heatpump_nt' THEN 32.0
              WHEN 'heatpump_geothermal' THEN 22.0
              WHEN 'heatpump_wastewater' THEN CASE WHEN month(g.ts) BETWEEN 4 AND 9 THEN 18.5 ELSE 13.5 END
              ELSE r.value END AS temp_c
  FROM grid g LEFT JOIN resampled r
    ON g.component = 'heatpump_canal' AND r.gauge = g.gauge AND r.metric = 'temperature' AND r.hour_idx = g.hour_idx
)
SELECT gauge, year, component || '-efficiency' AS name, hour_idx, ts,
       CASE WHEN temp_c IS NOT NULL AND temp_c <> 88 THEN 0.4 * (88 + 273.15) / ((88 + 273.15) - (temp_c + 273.15)) END AS cop
FROM temps
