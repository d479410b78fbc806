-- Click and impression groups of 2021-06-30 full-outer-joined on key and instant.
WITH clicks AS (
  SELECT brand, wall_id, wallgroup_id, campaign_id, event_type, timezone('UTC', event_time) AS click_time, count(*) AS clicks
  FROM (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/30' OR substr(source_file, 1, 13) IN ('2021/06/29/23', '2021/07/01/00')) AND presto_ts BETWEEN '2021-06-30' AND '2021-06-30 24:00:00' AND event_type = 'product-click' AND event_time IS NOT NULL) GROUP BY ALL),
imps AS (
  SELECT brand AS imp_brand, wall_id AS imp_wall_id, wallgroup_id AS imp_wallgroup_id, campaign_id AS imp_campaign_id,
         event_type AS imp_event_type, timezone('UTC', event_time) AS impression_time, count(*) AS impressions
  FROM (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/30' OR substr(source_file, 1, 13) IN ('2021/06/29/23', '2021/07/01/00')) AND presto_ts BETWEEN '2021-06-30' AND '2021-06-30 24:00:00' AND event_type = 'product-impression' AND event_time IS NOT NULL) GROUP BY ALL)
SELECT brand, wall_id, wallgroup_id, campaign_id, click_time AS event_time, clicks,
       imp_brand, imp_wall_id, imp_wallgroup_id, imp_campaign_id, impression_time AS imp_event_time, impressions
FROM clicks FULL OUTER JOIN imps
  ON clicks.brand = imps.imp_brand AND clicks.wall_id = imps.imp_wall_id AND clicks.wallgroup_id = imps.imp_wallgroup_id
 AND clicks.campaign_id = imps.imp_campaign_id AND clicks.click_time = imps.impression_time
