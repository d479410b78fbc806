-- Weekly wall impressions per key beside the week before.
WITH w AS (SELECT brand, wall_id, wallgroup_id, campaign_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week, count(*) AS n
           FROM wall_events WHERE event_type = 'wall-impression' AND event_time IS NOT NULL GROUP BY ALL),
     u AS (SELECT brand, wall_id, wallgroup_id, campaign_id, week, n AS cur, 0 AS prev FROM w
           UNION ALL SELECT brand, wall_id, wallgroup_id, campaign_id, CAST(week + INTERVAL 7 DAY AS DATE), 0, n FROM w),
     g AS (SELECT brand, wall_id, wallgroup_id, campaign_id, week, sum(cur) AS impressions, sum(prev) AS previous FROM u GROUP BY ALL)
SELECT brand, wall_id, wallgroup_id, campaign_id, week, CAST(impressions AS BIGINT) AS impressions, CAST(previous AS BIGINT) AS previous,
       100.0 * (impressions - previous) / NULLIF(previous, 0) AS percent_change
FROM g WHERE week BETWEEN DATE '2021-05-31' AND DATE '2021-06-28'
