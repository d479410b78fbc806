-- Product CTR: clicks over impressions per key and 1 DAY window.
SELECT brand, wall_id, wallgroup_id, campaign_id,
       time_bucket(INTERVAL 1 DAY, timezone('UTC', event_time), TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 DAY, timezone('UTC', event_time), TIMESTAMP '1970-01-01') + INTERVAL 1 DAY AS window_end,
       CAST(count_if(event_type = 'product-click') AS BIGINT) AS clicks,
       CAST(count_if(event_type = 'product-impression') AS BIGINT) AS impressions,
       CAST(count_if(event_type = 'product-click') AS DOUBLE) / NULLIF(count_if(event_type = 'product-impression'), 0) AS ctr
FROM wall_events
WHERE event_type IN ('product-click', 'product-impression') AND event_time IS NOT NULL
GROUP BY ALL
