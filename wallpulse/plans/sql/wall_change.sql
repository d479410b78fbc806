-- Percent change of daily wall impression totals per key, 2021-06-29 to 2021-06-30.
WITH prev AS (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/29' OR substr(source_file, 1, 13) IN ('2021/06/28/23', '2021/06/30/00')) AND presto_ts BETWEEN '2021-06-29' AND '2021-06-29 24:00:00' AND event_type = 'wall-impression'),
     cur AS (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/30' OR substr(source_file, 1, 13) IN ('2021/06/29/23', '2021/07/01/00')) AND presto_ts BETWEEN '2021-06-30' AND '2021-06-30 24:00:00' AND event_type = 'wall-impression'),
     tagged AS (SELECT brand, wall_id, wallgroup_id, campaign_id, 1 AS p, 0 AS c FROM prev UNION ALL SELECT brand, wall_id, wallgroup_id, campaign_id, 0, 1 FROM cur)
SELECT brand, wall_id, wallgroup_id, campaign_id, CAST(sum(p) AS BIGINT) AS previous, CAST(sum(c) AS BIGINT) AS current,
       100.0 * (sum(c) - sum(p)) / NULLIF(sum(p), 0) AS percent_change
FROM tagged GROUP BY ALL
