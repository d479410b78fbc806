-- Daily impressions per brand from the latest document of each key.
WITH latest AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, wall_id, wallgroup_id, campaign_id, window_start
                                 ORDER BY written_at DESC, batch_id DESC, doc_id DESC) AS rk
    FROM impression_docs) WHERE rk = 1)
SELECT brand, CAST(timezone('UTC', window_start) AS DATE) AS day, count(*) AS documents, CAST(sum(impressions) AS BIGINT) AS impressions
FROM latest GROUP BY ALL
