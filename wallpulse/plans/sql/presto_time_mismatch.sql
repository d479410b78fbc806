-- Per UTC day: text times missing, malformed or naming another instant.
WITH r AS (SELECT event_time, presto_ts,
                  CASE WHEN regexp_full_match(presto_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?')
                       THEN CASE WHEN length(presto_ts) = 19 THEN try_strptime(presto_ts, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(presto_ts, '%Y-%m-%d %H:%M:%S.%g') END END AS parsed
           FROM wall_events WHERE event_time IS NOT NULL)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS rows,
       CAST(count_if(presto_ts IS NULL) AS BIGINT) AS null_presto,
       CAST(count_if(presto_ts IS NOT NULL AND parsed IS NULL) AS BIGINT) AS bad_format,
       CAST(count_if(parsed IS NOT NULL AND epoch_ms(parsed) <> epoch_ms(event_time)) AS BIGINT) AS other_instant
FROM r GROUP BY 1
