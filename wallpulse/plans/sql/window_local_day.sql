-- Wall impressions per key and Europe/Berlin calendar day.
SELECT brand, wall_id, wallgroup_id, campaign_id, CAST(timezone('Europe/Berlin', event_time) AS DATE) AS local_day, count(*) AS impressions
FROM wall_events WHERE event_type = 'wall-impression' AND event_time IS NOT NULL GROUP BY ALL
