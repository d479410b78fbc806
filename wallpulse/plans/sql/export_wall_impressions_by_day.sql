-- 20-minute wall impression counts with their UTC day.
SELECT CAST(time_bucket(INTERVAL 20 MINUTE, timezone('UTC', event_time), TIMESTAMP '1970-01-01') AS DATE) AS day, brand, wall_id, wallgroup_id, campaign_id,
       time_bucket(INTERVAL 20 MINUTE, timezone('UTC', event_time), TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 20 MINUTE, timezone('UTC', event_time), TIMESTAMP '1970-01-01') + INTERVAL 20 MINUTE AS window_end,
       count(*) AS impressions
FROM wall_events WHERE event_type = 'wall-impression' AND event_time IS NOT NULL GROUP BY ALL
