-- Event fields of rows whose type is exactly wall-impression.
SELECT brand, wall_id, wallgroup_id, campaign_id, event_type, timezone('UTC', event_time) AS event_time, presto_ts FROM wall_events WHERE event_type = 'wall-impression'
