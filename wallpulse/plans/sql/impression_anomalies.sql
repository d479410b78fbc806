-- Wall-days three or more standard deviations from the previous seven days.
WITH c AS (SELECT wall_id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS c FROM wall_events
           WHERE event_type = 'wall-impression' AND wall_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
     walls AS (SELECT DISTINCT wall_id FROM c),
     days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2021-06-01', DATE '2021-06-30', INTERVAL 1 DAY) t(d)),
     grid AS (SELECT wall_id, day FROM walls CROSS JOIN days),
     g AS (SELECT grid.wall_id, grid.day, coalesce(c.c, 0) AS c FROM grid LEFT JOIN c USING (wall_id, day)),
     s AS (SELECT wall_id, day, c,
                  avg(c) OVER w AS mean_7d, stddev_pop(c) OVER w AS std_7d, count(*) OVER w AS n
           FROM g WINDOW w AS (PARTITION BY wall_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT wall_id, day, CAST(c AS BIGINT) AS impressions, mean_7d, std_7d, (c - mean_7d) / std_7d AS z
FROM s WHERE day BETWEEN DATE '2021-06-08' AND DATE '2021-06-30' AND std_7d > 1e-12 AND abs((c - mean_7d) / std_7d) >= 3 - 1e-9
