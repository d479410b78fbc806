-- Result keys where stored and recomputed 20-minute counts disagree.
WITH latest AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, wall_id, wallgroup_id, campaign_id, window_start
                                 ORDER BY written_at DESC, batch_id DESC, doc_id DESC) AS rk
    FROM impression_docs) WHERE rk = 1),
rec AS (SELECT brand, wall_id, wallgroup_id, campaign_id, time_bucket(INTERVAL 20 MINUTE, timezone('UTC', event_time), TIMESTAMP '1970-01-01') AS window_start, count(*) AS n
        FROM wall_events WHERE event_type = 'wall-impression' AND event_time IS NOT NULL GROUP BY ALL),
st AS (SELECT brand, wall_id, wallgroup_id, campaign_id, timezone('UTC', window_start) AS window_start, impressions FROM latest),
j AS (SELECT coalesce(st.brand, rec.brand) AS brand, coalesce(st.wall_id, rec.wall_id) AS wall_id,
             coalesce(st.wallgroup_id, rec.wallgroup_id) AS wallgroup_id, coalesce(st.campaign_id, rec.campaign_id) AS campaign_id,
             coalesce(st.window_start, rec.window_start) AS window_start, st.impressions AS stored, coalesce(rec.n, 0) AS recomputed
      FROM st FULL OUTER JOIN rec
        ON st.brand IS NOT DISTINCT FROM rec.brand AND st.wall_id IS NOT DISTINCT FROM rec.wall_id
       AND st.wallgroup_id IS NOT DISTINCT FROM rec.wallgroup_id AND st.campaign_id IS NOT DISTINCT FROM rec.campaign_id
       AND st.window_start = rec.window_start)
SELECT brand, wall_id, wallgroup_id, campaign_id, window_start, stored, CAST(recomputed AS BIGINT) AS recomputed,
       CAST(recomputed - coalesce(stored, 0) AS BIGINT) AS difference
FROM j WHERE stored IS NULL OR stored <> recomputed
