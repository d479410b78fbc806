-- Trailing seven-day product CTR per key and active day.
WITH d AS (SELECT brand, wall_id, wallgroup_id, campaign_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
                  count_if(event_type = 'product-click') AS c, count_if(event_type = 'product-impression') AS i
           FROM wall_events WHERE event_time IS NOT NULL AND event_type IN ('product-click', 'product-impression')
           GROUP BY ALL)
SELECT a.brand, a.wall_id, a.wallgroup_id, a.campaign_id, a.day,
       CAST(sum(b.c) AS BIGINT) AS clicks_7d, CAST(sum(b.i) AS BIGINT) AS impressions_7d,
       CAST(sum(b.c) AS DOUBLE) / NULLIF(sum(b.i), 0) AS ctr_7d
FROM d a JOIN d b
  ON a.brand IS NOT DISTINCT FROM b.brand AND a.wall_id IS NOT DISTINCT FROM b.wall_id
 AND a.wallgroup_id IS NOT DISTINCT FROM b.wallgroup_id AND a.campaign_id IS NOT DISTINCT FROM b.campaign_id
 AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.brand, a.wall_id, a.wallgroup_id, a.campaign_id, a.day
