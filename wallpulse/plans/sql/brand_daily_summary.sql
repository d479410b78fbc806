-- Per brand and UTC day: five type counts, product CTR and engagement rate.
SELECT brand, CAST(timezone('UTC', event_time) AS DATE) AS day,
       CAST(count_if(event_type = 'wall-impression') AS BIGINT) AS wall_impressions,
       CAST(count_if(event_type = 'product-impression') AS BIGINT) AS product_impressions,
       CAST(count_if(event_type = 'product-click') AS BIGINT) AS product_clicks,
       CAST(count_if(event_type = 'post-impression') AS BIGINT) AS post_impressions,
       CAST(count_if(event_type = 'post-click') AS BIGINT) AS post_clicks,
       CAST(count_if(event_type = 'product-click') AS DOUBLE) / NULLIF(count_if(event_type = 'product-impression'), 0) AS product_ctr,
       CAST(count_if(event_type = 'post-click') AS DOUBLE) / NULLIF(count_if(event_type = 'post-impression'), 0) AS engagement_rate
FROM wall_events
WHERE event_time IS NOT NULL
  AND event_type IN ('wall-impression', 'product-impression', 'product-click', 'post-impression', 'post-click')
GROUP BY ALL
