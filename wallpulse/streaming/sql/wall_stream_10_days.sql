-- Per-instant wall impressions kept by a zero-delay watermark over ten-day windows.
WITH rows AS (SELECT * FROM wall_events WHERE event_type = 'wall-impression' AND event_time IS NOT NULL),
files AS (SELECT source_file, max(arrived_at) AS ord,
                 max(CASE WHEN event_type = 'wall-impression' AND event_time IS NOT NULL THEN event_time END) AS fmax
          FROM wall_events GROUP BY source_file),
marks AS (SELECT source_file,
                 max(fmax) OVER (ORDER BY ord, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 0 SECOND AS wm
          FROM files),
tagged AS (SELECT r.*, time_bucket(INTERVAL 10 DAY, timezone('UTC', r.event_time), TIMESTAMP '1970-01-01') AS ws,
                  time_bucket(INTERVAL 10 DAY, timezone('UTC', r.event_time), TIMESTAMP '1970-01-01') + INTERVAL 10 DAY AS we,
                  timezone('UTC', m.wm) AS wm
           FROM rows r JOIN marks m USING (source_file)),
kept AS (SELECT * FROM tagged WHERE wm IS NULL OR we > wm)
SELECT brand, wall_id, wallgroup_id, campaign_id, 'wall-impression' AS event_type, timezone('UTC', event_time) AS event_time, count(*) AS impressions FROM kept GROUP BY ALL
