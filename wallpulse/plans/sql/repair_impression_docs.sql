-- The latest stored document per result key.
WITH latest AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, wall_id, wallgroup_id, campaign_id, window_start
                                 ORDER BY written_at DESC, batch_id DESC, doc_id DESC) AS rk
    FROM impression_docs) WHERE rk = 1)
SELECT doc_id, brand, wall_id, wallgroup_id, campaign_id, event_type, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       isotimestamp, impressions, timezone('UTC', written_at) AS written_at, batch_id
FROM latest
