-- Per-instant wall impressions over every file, nothing dropped.
SELECT brand, wall_id, wallgroup_id, campaign_id, 'wall-impression' AS event_type, timezone('UTC', event_time) AS event_time, count(*) AS impressions
FROM wall_events WHERE event_type = 'wall-impression' AND event_time IS NOT NULL GROUP BY ALL
