-- The stored collection after merging the 20-minute counts of 2021-06-30.
WITH new AS (SELECT brand, wall_id, wallgroup_id, campaign_id, time_bucket(INTERVAL 20 MINUTE, timezone('UTC', event_time), TIMESTAMP '1970-01-01') AS window_start, count(*) AS impressions
             FROM (SELECT * FROM wall_events WHERE (substr(source_file, 1, 10) = '2021/06/30' OR substr(source_file, 1, 13) IN ('2021/06/29/23', '2021/07/01/00')) AND presto_ts BETWEEN '2021-06-30' AND '2021-06-30 24:00:00' AND event_type = 'wall-impression' AND event_time IS NOT NULL) GROUP BY ALL),
     old AS (SELECT brand, wall_id, wallgroup_id, campaign_id, event_type, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, impressions FROM impression_docs)
SELECT * FROM old
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.brand IS NOT DISTINCT FROM old.brand AND new.wall_id IS NOT DISTINCT FROM old.wall_id
                  AND new.wallgroup_id IS NOT DISTINCT FROM old.wallgroup_id AND new.campaign_id IS NOT DISTINCT FROM old.campaign_id
                  AND new.window_start = old.window_start)
UNION ALL
SELECT brand, wall_id, wallgroup_id, campaign_id, 'wall-impression', window_start, window_start + INTERVAL 20 MINUTE, impressions FROM new
