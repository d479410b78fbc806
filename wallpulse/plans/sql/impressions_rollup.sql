-- Daily wall impressions at four grains.
WITH r AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, brand, wallgroup_id, wall_id, campaign_id
           FROM wall_events WHERE event_type = 'wall-impression' AND event_time IS NOT NULL)
SELECT 1 AS grain, day, brand, NULL AS wallgroup_id, NULL AS wall_id, NULL AS campaign_id, count(*) AS impressions FROM r GROUP BY day, brand
UNION ALL
SELECT 2, day, brand, wallgroup_id, NULL, NULL, count(*) FROM r GROUP BY day, brand, wallgroup_id
UNION ALL
SELECT 3, day, brand, wallgroup_id, wall_id, NULL, count(*) FROM r GROUP BY day, brand, wallgroup_id, wall_id
UNION ALL
SELECT 4, day, brand, wallgroup_id, wall_id, campaign_id, count(*) FROM r GROUP BY day, brand, wallgroup_id, wall_id, campaign_id
