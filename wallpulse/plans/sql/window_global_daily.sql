-- All events per UTC day.
SELECT time_bucket(INTERVAL 1 DAY, timezone('UTC', event_time), TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 DAY, timezone('UTC', event_time), TIMESTAMP '1970-01-01') + INTERVAL 1 DAY AS window_end,
       count(*) AS events
FROM wall_events WHERE event_time IS NOT NULL GROUP BY ALL
