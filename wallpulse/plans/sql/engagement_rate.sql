-- Engagement rate: clicks over impressions per key and 20 MINUTE window.
SELECT brand, wall_id, wallgroup_id, campaign_id,
       time_bucket(INTERVAL 20 MINUTE, timezone('UTC', event_time), TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 20 MINUTE, timezone('UTC', event_time), TIMESTAMP '1970-01-01') + INTERVAL 20 MINUTE AS window_end,
       CAST(count_if(event_type = 'post-click') AS BIGINT) AS clicks,
       CAST(count_if(event_type = 'post-impression') AS BIGINT) AS impressions,
       CAST(count_if(event_type = 'post-click') AS DOUBLE) / NULLIF(count_if(event_type = 'post-impression'), 0) AS rate
FROM wall_events
WHERE event_type IN ('post-click', 'post-impression') AND event_time IS NOT NULL
GROUP BY ALL
