-- Per-instant wall impressions of 2021-06-30 as documents.
SELECT brand AS BRAND, wall_id AS WALL_ID, wallgroup_id AS WALLGROUP_ID, campaign_id AS CAMPAIGN_ID,
       'wall-impression' AS EVENT_TYPE, strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS ISOTIMESTAMP, count(*) AS IMPRESSIONS
FROM (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/30' OR substr(source_file, 1, 13) IN ('2021/06/29/23', '2021/07/01/00')) AND presto_ts BETWEEN '2021-06-30' AND '2021-06-30 24:00:00' AND event_type = 'wall-impression' AND event_time IS NOT NULL)
GROUP BY brand, wall_id, wallgroup_id, campaign_id, event_time
