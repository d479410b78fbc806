-- Per wall and UTC day: the three funnel counts and step rates.
SELECT wall_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
       CAST(count_if(event_type = 'wall-impression') AS BIGINT) AS wall_impressions,
       CAST(count_if(event_type = 'product-impression') AS BIGINT) AS product_impressions,
       CAST(count_if(event_type = 'product-click') AS BIGINT) AS product_clicks,
       CAST(count_if(event_type = 'product-impression') AS DOUBLE) / NULLIF(count_if(event_type = 'wall-impression'), 0) AS product_view_rate,
       CAST(count_if(event_type = 'product-click') AS DOUBLE) / NULLIF(count_if(event_type = 'product-impression'), 0) AS ctr
FROM wall_events
WHERE wall_id IS NOT NULL AND event_time IS NOT NULL
  AND event_type IN ('wall-impression', 'product-impression', 'product-click')
GROUP BY ALL
