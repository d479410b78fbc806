-- Day before: wall impressions of 2021-06-29 per key and exact instant.
SELECT brand, wall_id, wallgroup_id, campaign_id, 'wall-impression' AS event_type, timezone('UTC', event_time) AS event_time, count(*) AS impressions
FROM (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/29' OR substr(source_file, 1, 13) IN ('2021/06/28/23', '2021/06/30/00')) AND presto_ts BETWEEN '2021-06-29' AND '2021-06-29 24:00:00' AND event_type = 'wall-impression' AND event_time IS NOT NULL)
GROUP BY ALL
