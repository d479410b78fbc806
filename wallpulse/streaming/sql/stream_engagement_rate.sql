-- Post engagement per key and 20 minutes, of the rows that no earlier file made late.
WITH rows AS (SELECT * FROM wall_events WHERE event_type IN ('post-click', 'post-impression') AND event_time IS NOT NULL),
files AS (SELECT source_file, max(arrived_at) AS ord,
                 max(CASE WHEN event_type IN ('post-click', 'post-impression') AND event_time IS NOT NULL THEN event_time END) AS fmax
          FROM wall_events GROUP BY source_file),
marks AS (SELECT source_file,
                 max(fmax) OVER (ORDER BY ord, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 0 SECOND AS wm
          FROM files),
tagged AS (SELECT r.*, time_bucket(INTERVAL 20 MINUTE, timezone('UTC', r.event_time), TIMESTAMP '1970-01-01') AS ws,
                  time_bucket(INTERVAL 20 MINUTE, timezone('UTC', r.event_time), TIMESTAMP '1970-01-01') + INTERVAL 20 MINUTE AS we,
                  timezone('UTC', m.wm) AS wm
           FROM rows r JOIN marks m USING (source_file)),
kept AS (SELECT * FROM tagged WHERE wm IS NULL OR we > wm)
SELECT brand, wall_id, wallgroup_id, campaign_id, ws AS window_start, we AS window_end, count(*) FILTER (event_type = 'post-click') AS clicks, count(*) FILTER (event_type = 'post-impression') AS impressions, count(*) FILTER (event_type = 'post-click') / nullif(count(*) FILTER (event_type = 'post-impression'), 0) AS rate FROM kept GROUP BY ALL
