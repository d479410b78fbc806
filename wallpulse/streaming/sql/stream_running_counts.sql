-- Wall impressions per key over every file.
SELECT brand, wall_id, wallgroup_id, campaign_id, 'wall-impression' AS event_type, count(*) AS impressions
FROM wall_events WHERE event_type = 'wall-impression' GROUP BY ALL
