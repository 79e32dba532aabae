-- Do PV orientation weights sum to one per site and technology?
SELECT site, technology, coalesce(sum(weight), 0) AS total, count(*) AS n,
       count(*) FILTER (WHERE weight IS NULL) AS n_null,
       count(*) FILTER (WHERE NOT (tilt IN (30, 90) AND azimuth IN (90, 135, 180, 225, 270))) AS n_unknown,
       abs(coalesce(sum(weight), 0) - 1) <= 1e-9 AND count(*) FILTER (WHERE weight IS NULL) = 0
         AND count(*) FILTER (WHERE NOT (tilt IN (30, 90) AND azimuth IN (90, 135, 180, 225, 270))) = 0 AS ok
FROM pv_weights GROUP BY ALL
