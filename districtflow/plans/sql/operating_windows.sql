-- Daily operating window of each source from the first name rule it matches.
WITH rules(priority, key, start_hour, end_hour) AS (VALUES
  (1, 'Kälteanlage-HUB-Kältezentrale', 0, 24), (2, 'NSHV', 0, 24), (3, 'zentrales Kühlsystem', 0, 24),
  (4, 'Luftkondensator', 0, 24), (5, 'Druckluft', 0, 24), (6, 'Abwasser', 0, 24),
  (7, 'Abwärme aus Gewerbekälteanlage', 0, 24), (8, 'iKWK Modul', 6, 17), (9, 'NEZ Modul', 7, 16),
  (10, 'Glasmodul', 8, 16), (11, 'KKM', 8, 16), (12, 'RLT', 8, 16), (13, 'KM', 7, 22), (14, 'Kälte BFS 360', 6, 18)
), hits AS (
  SELECT s.source_id, min_by(r.start_hour, r.priority) AS start_hour, min_by(r.end_hour, r.priority) AS end_hour
  FROM heat_sources s JOIN rules r ON contains(s.name, r.key) GROUP BY s.source_id
)
SELECT s.source_id, s.name, CAST(coalesce(h.start_hour, 0) AS INTEGER) AS start_hour,
       CAST(coalesce(h.end_hour, 24) AS INTEGER) AS end_hour
FROM heat_sources s LEFT JOIN hits h USING (source_id)
