-- Events delivered more than once.
SELECT brand, wall_id, wallgroup_id, campaign_id, event_type, timezone('UTC', event_time) AS event_time, presto_ts, count(*) AS deliveries, count(DISTINCT source_file) AS files
FROM wall_events GROUP BY ALL HAVING count(*) > 1
