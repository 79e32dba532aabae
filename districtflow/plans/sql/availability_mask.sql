-- Hourly availability of each waste-heat source over 2025 from its window, daily hours and weekend flag.
WITH rules(priority, key, start_hour, end_hour) AS (VALUES
  (1, 'Kälteanlage-HUB-Kältezentrale', 0, 24), (2, 'NSHV', 0, 24), (3, 'zentrales Kühlsystem', 0, 24),
  (4, 'Luftkondensator', 0, 24), (5, 'Druckluft', 0, 24), (6, 'Abwasser', 0, 24),
  (7, 'Abwärme aus Gewerbekälteanlage', 0, 24), (8, 'iKWK Modul', 6, 17), (9, 'NEZ Modul', 7, 16),
  (10, 'Glasmodul', 8, 16), (11, 'KKM', 8, 16), (12, 'RLT', 8, 16), (13, 'KM', 7, 22), (14, 'Kälte BFS 360', 6, 18)
), hits AS (
  SELECT s.source_id, min_by(r.start_hour, r.priority) AS start_hour, min_by(r.end_hour, r.priority) AS end_hour
  FROM heat_sources s JOIN rules r ON contains(s.name, r.key) GROUP BY s.source_id
), win AS (
  SELECT s.source_id, s.hours_per_day, s.weekend, coalesce(h.start_hour, 0) AS start_hour,
         coalesce(h.end_hour, 24) AS end_hour
  FROM heat_sources s LEFT JOIN hits h USING (source_id)
), grid AS (
  SELECT w.*, CAST(t.i AS INTEGER) AS hour_idx, make_timestamp(2025, 1, 1, 0, 0, 0) + to_hours(t.i) AS ts
  FROM win w CROSS JOIN range(0, 8760) t(i)
)
SELECT source_id, hour_idx,
       CASE WHEN weekend = 'Nein' AND isodow(ts) >= 6 THEN 0.0
            WHEN hour(ts) >= start_hour AND hour(ts) < end_hour
              THEN least(hours_per_day / greatest(end_hour - start_hour, 1), 1.0)
            ELSE 0.0 END AS availability
FROM grid
