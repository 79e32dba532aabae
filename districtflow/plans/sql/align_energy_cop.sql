-- Hourly waste-heat energy of each heat pump paired with its fixed-temperature COP.
WITH latest AS (
  SELECT site, folder, building, max(delivered_at) AS delivered_at FROM building_loads GROUP BY ALL
), cur AS (
  SELECT DISTINCT l.* FROM building_loads l JOIN latest USING (site, folder, building, delivered_at)
), side AS (
  SELECT site, folder, building,
         CASE WHEN json_valid(sidecar_json) THEN json_extract_string(sidecar_json, '$.buildingType') END AS bt
  FROM building_sidecars
), complete AS (
  SELECT site, folder, building FROM cur WHERE row_pos BETWEEN 0 AND 8759
  GROUP BY ALL HAVING count(DISTINCT row_pos) = 8760
), rows AS (
  SELECT c.*, CASE WHEN s.bt = 'residential' THEN 'residential' ELSE 'non_residential' END AS cls,
         split_part(folder, '_', 1) AS horizon,
         split_part(folder, '_', 1) || '_' || split_part(folder, '_', 2) || '_' || split_part(folder, '_', 3) AS scenario,
         array_to_string(string_split(folder, '_')[4:], '_') AS topology
  FROM cur c JOIN complete USING (site, folder, building) JOIN side s USING (site, folder, building)
  WHERE row_pos BETWEEN 0 AND 8759
), long AS (
  SELECT site, scenario, horizon, 'electricity-' || cls AS name, row_pos AS hour_idx, plug_loads AS kwh FROM rows
  UNION ALL SELECT site, scenario, horizon, 'mobility-' || cls, row_pos, emob FROM rows
  UNION ALL SELECT site, scenario, horizon, 'heat_' || topology || '-' || cls, row_pos, space_heat + dhw FROM rows
  UNION ALL SELECT site, scenario, horizon, 'cool-' || cls, row_pos, space_cool + process_cool FROM rows
), hourly AS (
  SELECT site, scenario, any_value(horizon) AS horizon, name, hour_idx,
         CASE WHEN count(*) = count(kwh) THEN sum(kwh) END AS kwh
  FROM long GROUP BY site, scenario, name, hour_idx
), prof AS (
SELECT site, scenario, name, CAST(hour_idx AS INTEGER) AS hour_idx,
       make_timestamp(CASE WHEN horizon = 'statusquo' THEN 2025 ELSE CAST(horizon AS INTEGER) END, 1, 1, 0, 0, 0)
         + to_hours(hour_idx) AS ts,
       kwh,
       kwh / nullif(sum(kwh) OVER (PARTITION BY site, scenario, name), 0) AS share
FROM hourly
), mapping(name, shape) AS (VALUES
  ('heat_central-residential', 'heat'), ('heat_central-non_residential', 'heat'),
  ('cool-residential', 'cool'), ('cool-non_residential', 'cool')
), sums AS (
  SELECT site, scenario, shape, hour_idx, sum(coalesce(share, 0)) AS v
  FROM prof JOIN mapping USING (name) GROUP BY ALL
), grid AS (
  SELECT k.site, k.scenario, s.shape, CAST(h.i AS INTEGER) AS hour_idx
  FROM (SELECT DISTINCT site, scenario FROM prof) k
  CROSS JOIN (VALUES ('heat'), ('cool')) s(shape) CROSS JOIN range(0, 8760) h(i)
), filled AS (
  SELECT g.*, coalesce(s.v, 0) AS v FROM grid g LEFT JOIN sums s USING (site, scenario, shape, hour_idx)
), shapes AS (
SELECT site, scenario, shape, hour_idx,
       CASE WHEN sum(v) OVER w <> 0 THEN v / sum(v) OVER w END AS share
FROM filled WINDOW w AS (PARTITION BY site, scenario, shape)
), rules(priority, key, start_hour, end_hour) AS (VALUES
  (1, 'Kälteanlage-HUB-Kältezentrale', 0, 24), (2, 'NSHV', 0, 24), (3, 'zentrales Kühlsystem', 0, 24),
  (4, 'Luftkondensator', 0, 24), (5, 'Druckluft', 0, 24), (6, 'Abwasser', 0, 24),
  (7, 'Abwärme aus Gewerbekälteanlage', 0, 24), (8, 'iKWK Modul', 6, 17), (9, 'NEZ Modul', 7, 16),
  (10, 'Glasmodul', 8, 16), (11, 'KKM', 8, 16), (12, 'RLT', 8, 16), (13, 'KM', 7, 22), (14, 'Kälte BFS 360', 6, 18)
), hits AS (
  SELECT s.source_id, min_by(r.start_hour, r.priority) AS start_hour, min_by(r.end_hour, r.priority) AS end_hour
  FROM heat_sources s JOIN rules r ON contains(s.name, r.key) GROUP BY s.source_id
), src AS (
  SELECT s.source_id, s.site, s.annual_kwh, s.hours_per_day, s.weekend, s.monthly_kw,
         CASE WHEN s.temp_range IN ('>=110 °C', '90 - 110 °C') THEN 'HT' WHEN s.temp_range = '60 - 90 °C' THEN 'MT'
              ELSE 'NT' END AS level,
         coalesce(h.start_hour, 0) AS start_hour, coalesce(h.end_hour, 24) AS end_hour,
         list_sum(s.monthly_kw) AS m_total, list_count(s.monthly_kw) AS m_valid, len(s.monthly_kw) AS m_n
  FROM heat_sources s LEFT JOIN hits h USING (source_id)
), spread0 AS (
  SELECT x.site, x.scenario, s.source_id, s.level, x.hour_idx, coalesce(x.share, 0) AS v,
         make_timestamp(CASE WHEN split_part(x.scenario, '_', 1) = 'statusquo' THEN 2025 ELSE TRY_CAST(split_part(x.scenario, '_', 1) AS INTEGER) END, 1, 1, 0, 0, 0) + to_hours(x.hour_idx) AS ts,
         s.annual_kwh, s.hours_per_day, s.weekend, s.start_hour, s.end_hour, s.monthly_kw, s.m_total, s.m_valid, s.m_n
  FROM shapes x JOIN src s ON s.site = x.site AND x.shape = CASE WHEN s.level = 'NT' THEN 'cool' ELSE 'heat' END
), spread1 AS (
  SELECT *, month(ts) AS mon,
         v * CASE WHEN weekend = 'Nein' AND isodow(ts) >= 6 THEN 0.0
                  WHEN hour(ts) >= start_hour AND hour(ts) < end_hour
                    THEN least(hours_per_day / greatest(end_hour - start_hour, 1), 1.0)
                  ELSE 0.0 END AS b1
  FROM spread0
), spread2 AS (
  SELECT *, sum(b1) OVER m AS s1, sum(v) OVER m AS s2, count(*) OVER m AS n
  FROM spread1 WINDOW m AS (PARTITION BY site, scenario, source_id, mon)
), disagg AS (
  SELECT site, scenario, source_id, level, CAST(hour_idx AS INTEGER) AS hour_idx,
         annual_kwh
           * CASE WHEN m_valid < m_n THEN NULL WHEN m_total = 0 THEN 1.0 / 12 ELSE monthly_kw[mon] / m_total END
           * CASE WHEN s1 <> 0 THEN b1 / s1 WHEN s2 <> 0 THEN v / s2 ELSE 1.0 / n END AS kwh
  FROM spread2
), levels AS (
  SELECT site, scenario, level, hour_idx, CASE WHEN count(*) = count(kwh) THEN sum(kwh) END AS level_kwh
  FROM disagg GROUP BY ALL
), targets AS (
  SELECT DISTINCT ON (site, source_key) site, source_key, mwh_2025, mwh_2035, mwh_2050 FROM heat_targets
), level_keys(level, source_key) AS (VALUES ('HT', 'ht'), ('MT', 'mt'), ('NT', 'nt'), ('OFFICE', 'office')
), level_spine AS (
  SELECT x.site, x.scenario, x.hour_idx, x.share AS cool_share, lk.level, lk.source_key,
         CASE WHEN split_part(x.scenario, '_', 1) = 'statusquo' THEN 2025 ELSE TRY_CAST(split_part(x.scenario, '_', 1) AS INTEGER) END AS year
  FROM shapes x CROSS JOIN level_keys lk WHERE x.shape = 'cool'
), level_rows AS (
  SELECT sp.*, l.level_kwh,
         CASE sp.year WHEN 2025 THEN t.mwh_2025 WHEN 2035 THEN t.mwh_2035 WHEN 2050 THEN t.mwh_2050 END * 1000.0
           AS target_kwh
  FROM level_spine sp LEFT JOIN levels l USING (site, scenario, level, hour_idx)
  LEFT JOIN targets t USING (site, source_key)
), rescaled AS (
  SELECT site, scenario, year, 'heatpump_' || source_key || '-low_temperature_potential' AS name, hour_idx,
         CASE WHEN level = 'OFFICE' THEN cool_share * target_kwh
              WHEN count(*) FILTER (WHERE level_kwh IS NULL) OVER w = 0 AND sum(level_kwh) OVER w <> 0
                THEN level_kwh * target_kwh / sum(level_kwh) OVER w END AS kwh
  FROM level_rows WINDOW w AS (PARTITION BY site, scenario, level)
), aligned AS (
  SELECT site, scenario, CAST(year AS INTEGER) AS year,
         replace(name, '-low_temperature_potential', '') AS technology, hour_idx, kwh AS energy_kwh,
         CASE replace(name, '-low_temperature_potential', '')
              WHEN 'heatpump_office' THEN 45.0 WHEN 'heatpump_mt' THEN 59.0 WHEN 'heatpump_nt' THEN 32.0 END AS temp_c
  FROM rescaled WHERE name IN ('heatpump_office-low_temperature_potential', 'heatpump_mt-low_temperature_potential',
                               'heatpump_nt-low_temperature_potential')
), powered AS (
  SELECT site, scenario, year, technology, hour_idx, energy_kwh,
         CASE WHEN temp_c IS NOT NULL AND temp_c <> 88 THEN 0.4 * (88 + 273.15) / ((88 + 273.15) - (temp_c + 273.15)) END
           AS cop
  FROM aligned
), with_power AS (
  SELECT *, CASE WHEN cop <> 0 THEN energy_kwh / cop END AS power FROM powered
), dynamic AS (
  SELECT site, scenario, technology AS name, round(quantile_cont(power, 0.95) * avg(cop), 2) AS capacity_potential
  FROM with_power GROUP BY site, scenario, technology
)
SELECT site, scenario, year, technology, CAST(hour_idx AS INTEGER) AS hour_idx, energy_kwh, cop FROM powered
