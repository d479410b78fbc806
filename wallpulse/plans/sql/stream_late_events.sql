-- Per file, wall impressions a 20-second watermark drops from two-minute windows.
WITH rows AS (SELECT * FROM wall_events WHERE event_type = 'wall-impression' AND event_time IS NOT NULL),
files AS (SELECT source_file, max(arrived_at) AS ord,
                 max(CASE WHEN event_type = 'wall-impression' AND event_time IS NOT NULL THEN event_time END) AS fmax
          FROM wall_events GROUP BY source_file),
marks AS (SELECT source_file,
                 max(fmax) OVER (ORDER BY ord, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 20 SECOND AS wm
          FROM files),
tagged AS (SELECT r.*, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', r.event_time), TIMESTAMP '1970-01-01') AS ws,
                  time_bucket(INTERVAL 2 MINUTE, timezone('UTC', r.event_time), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS we,
                  timezone('UTC', m.wm) AS wm
           FROM rows r JOIN marks m USING (source_file)),
kept AS (SELECT * FROM tagged WHERE wm IS NULL OR we > wm)
SELECT source_file, count(*) AS late_events FROM tagged WHERE wm IS NOT NULL AND we <= wm GROUP BY source_file
