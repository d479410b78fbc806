-- Events per month and owner of the wall.
WITH spelled AS (SELECT lower(trim(brand, E' \t\r\n')) AS brand, wall_id, wallgroup_id, campaign_id,
                        lower(trim(event_type, E' \t\r\n')) AS event_type, timezone('UTC', event_time) AS event_time, timezone('UTC', arrived_at) AS arrived_at
                 FROM wall_events),
usable AS (SELECT * FROM spelled WHERE event_time IS NOT NULL
           AND event_type IN ('wall-impression', 'product-impression', 'product-click', 'post-impression', 'post-click')),
owners AS (SELECT wall_id, brand AS owner FROM (SELECT wall_id, brand, row_number() OVER (PARTITION BY wall_id ORDER BY count(*) DESC, brand) AS k
           FROM usable WHERE wall_id IS NOT NULL AND brand IS NOT NULL GROUP BY wall_id, brand) WHERE k = 1),
billed AS (SELECT coalesce(o.owner, u.brand) AS owner, u.* FROM usable u LEFT JOIN owners o USING (wall_id))
SELECT owner AS brand, date_trunc('month', event_time)::DATE AS month,
       count(*) FILTER (event_type = 'wall-impression') AS wall_impressions, count(*) FILTER (event_type = 'product-impression') AS product_impressions,
       count(*) FILTER (event_type = 'product-click') AS product_clicks, count(*) FILTER (event_type = 'post-impression') AS post_impressions,
       count(*) FILTER (event_type = 'post-click') AS post_clicks, count(*) FILTER (owner IS DISTINCT FROM brand) AS moved_in
FROM billed GROUP BY ALL
