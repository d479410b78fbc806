-- Wall impressions per key and exact instant over the whole table.
SELECT brand, wall_id, wallgroup_id, campaign_id, timezone('UTC', event_time) AS event_time, count(*) AS events
FROM wall_events WHERE event_type = 'wall-impression' AND event_time IS NOT NULL GROUP BY ALL
