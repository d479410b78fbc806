-- Walls with at least one percent of all wall impressions, counted exactly.
WITH c AS (SELECT wall_id, count(*) AS n FROM wall_events WHERE event_type = 'wall-impression' AND wall_id IS NOT NULL GROUP BY wall_id)
SELECT wall_id, n AS estimated_impressions FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
