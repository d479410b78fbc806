-- Per-instant daily wall impression report for every day of June 2021.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2021-06-01', DATE '2021-06-30', INTERVAL 1 DAY) t(d)),
dayrows AS (
  SELECT days.day, e.* FROM days JOIN wall_events e
    ON e.presto_ts BETWEEN strftime(days.day, '%Y-%m-%d') AND strftime(days.day, '%Y-%m-%d') || ' 24:00:00'
   AND (substr(e.source_file, 1, 10) = strftime(days.day, '%Y/%m/%d')
        OR substr(e.source_file, 1, 13) = strftime(days.day - 1, '%Y/%m/%d') || '/23'
        OR substr(e.source_file, 1, 13) = strftime(days.day + 1, '%Y/%m/%d') || '/00')
  WHERE e.event_type = 'wall-impression' AND e.event_time IS NOT NULL)
SELECT day, brand, wall_id, wallgroup_id, campaign_id, 'wall-impression' AS event_type, timezone('UTC', event_time) AS event_time, count(*) AS impressions
FROM dayrows GROUP BY ALL
