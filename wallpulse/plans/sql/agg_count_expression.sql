-- COUNT of a comparison over the day's product clicks: true and false both count.
SELECT brand, wall_id, wallgroup_id, campaign_id, timezone('UTC', event_time) AS event_time, count(event_type = 'post-click') AS counted
FROM (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/30' OR substr(source_file, 1, 13) IN ('2021/06/29/23', '2021/07/01/00')) AND presto_ts BETWEEN '2021-06-30' AND '2021-06-30 24:00:00' AND event_type = 'product-click' AND event_time IS NOT NULL) GROUP BY ALL
