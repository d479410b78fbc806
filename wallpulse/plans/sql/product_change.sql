-- Day-over-day product impression and click differences per key.
WITH prev AS (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/29' OR substr(source_file, 1, 13) IN ('2021/06/28/23', '2021/06/30/00')) AND presto_ts BETWEEN '2021-06-29' AND '2021-06-29 24:00:00' AND event_type IN ('product-impression', 'product-click')),
     cur AS (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/30' OR substr(source_file, 1, 13) IN ('2021/06/29/23', '2021/07/01/00')) AND presto_ts BETWEEN '2021-06-30' AND '2021-06-30 24:00:00' AND event_type IN ('product-impression', 'product-click')),
     tagged AS (SELECT brand, wall_id, wallgroup_id, campaign_id, event_type, -1 AS w FROM prev UNION ALL SELECT brand, wall_id, wallgroup_id, campaign_id, event_type, 1 FROM cur)
SELECT brand, wall_id, wallgroup_id, campaign_id, 'product' AS event_type,
       CAST(sum(CASE WHEN event_type = 'product-impression' THEN w ELSE 0 END) AS BIGINT) AS imp_difference,
       CAST(sum(CASE WHEN event_type = 'product-click' THEN w ELSE 0 END) AS BIGINT) AS clicks_difference
FROM tagged GROUP BY ALL
