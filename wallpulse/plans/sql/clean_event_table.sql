-- Distinct events with brand and type in one spelling.
WITH spelled AS (SELECT lower(trim(brand, E' \t\r\n')) AS brand, wall_id, wallgroup_id, campaign_id,
                        lower(trim(event_type, E' \t\r\n')) AS event_type, timezone('UTC', event_time) AS event_time, timezone('UTC', arrived_at) AS arrived_at
                 FROM wall_events),
usable AS (SELECT * FROM spelled WHERE event_time IS NOT NULL
           AND event_type IN ('wall-impression', 'product-impression', 'product-click', 'post-impression', 'post-click'))
SELECT event_time::DATE AS day, brand, wall_id, wallgroup_id, campaign_id, event_type, event_time, count(*) AS deliveries, min(arrived_at) AS first_arrived_at
FROM usable GROUP BY ALL
