-- Change of mean wall impressions per instant, as the literal join of both days' instants.
WITH y AS (SELECT brand, wall_id, wallgroup_id, campaign_id, event_time, count(*) AS s
           FROM (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/29' OR substr(source_file, 1, 13) IN ('2021/06/28/23', '2021/06/30/00')) AND presto_ts BETWEEN '2021-06-29' AND '2021-06-29 24:00:00' AND event_type = 'wall-impression' AND event_time IS NOT NULL) GROUP BY ALL),
     t AS (SELECT brand, wall_id, wallgroup_id, campaign_id, event_time, count(*) AS s
           FROM (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/30' OR substr(source_file, 1, 13) IN ('2021/06/29/23', '2021/07/01/00')) AND presto_ts BETWEEN '2021-06-30' AND '2021-06-30 24:00:00' AND event_type = 'wall-impression' AND event_time IS NOT NULL) GROUP BY ALL),
     pairs AS (SELECT y.brand, y.wall_id, y.wallgroup_id, y.campaign_id, y.s AS s0, t.s AS s1
               FROM y JOIN t ON y.brand = t.brand AND y.wall_id = t.wall_id
                            AND y.wallgroup_id = t.wallgroup_id AND y.campaign_id = t.campaign_id)
SELECT brand, wall_id, wallgroup_id, campaign_id, 'wall-impression' AS event_type,
       CAST(trunc(CAST(100 * (sum(s1) - sum(s0)) AS HUGEINT) / CAST(sum(s0) AS HUGEINT)) AS BIGINT) AS difference
FROM pairs GROUP BY ALL
