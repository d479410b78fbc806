-- Event fields of rows whose text time passes the 2021-06-30 day filter.
SELECT brand, wall_id, wallgroup_id, campaign_id, event_type, timezone('UTC', event_time) AS event_time, presto_ts FROM wall_events WHERE presto_ts BETWEEN '2021-06-30' AND '2021-06-30 24:00:00'
