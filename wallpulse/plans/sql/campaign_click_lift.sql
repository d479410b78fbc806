-- Clicks of each campaign against those expected from the others on the same walls.
WITH own AS (SELECT wall_id, campaign_id, count(*) FILTER (event_type = 'product-impression') AS i, count(*) FILTER (event_type = 'product-click') AS c
             FROM wall_events WHERE wall_id IS NOT NULL AND event_type IN ('product-impression', 'product-click') GROUP BY ALL),
both_ AS (SELECT *, sum(i) OVER (PARTITION BY wall_id) - i AS oi, sum(c) OVER (PARTITION BY wall_id) - c AS oc FROM own)
SELECT campaign_id, count(*) AS walls, sum(i)::BIGINT AS impressions, sum(c)::BIGINT AS clicks, sum(i * oc / oi)::DOUBLE AS expected_clicks,
       (sum(c) / nullif(sum(i * oc / oi), 0))::DOUBLE AS lift
FROM both_ WHERE campaign_id IS NOT NULL AND i > 0 AND oi > 0 GROUP BY campaign_id
