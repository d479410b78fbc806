-- Day-over-day percent change of wall impressions per key for every day of June 2021.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2021-06-01', DATE '2021-06-30', INTERVAL 1 DAY) t(d)),
dayrows AS (
  SELECT days.day, e.* FROM days JOIN wall_events e
    ON e.presto_ts BETWEEN strftime(days.day, '%Y-%m-%d') AND strftime(days.day, '%Y-%m-%d') || ' 24:00:00'
   AND (substr(e.source_file, 1, 10) = strftime(days.day, '%Y/%m/%d')
        OR substr(e.source_file, 1, 13) = strftime(days.day - 1, '%Y/%m/%d') || '/23'
        OR substr(e.source_file, 1, 13) = strftime(days.day + 1, '%Y/%m/%d') || '/00')
  WHERE e.event_type = 'wall-impression'),
c AS (SELECT day, brand, wall_id, wallgroup_id, campaign_id, count(*) AS n FROM dayrows GROUP BY ALL),
u AS (SELECT day, brand, wall_id, wallgroup_id, campaign_id, n AS cur, 0 AS prev FROM c UNION ALL SELECT CAST(day + 1 AS DATE), brand, wall_id, wallgroup_id, campaign_id, 0, n FROM c),
g AS (SELECT day, brand, wall_id, wallgroup_id, campaign_id, sum(prev) AS previous, sum(cur) AS current FROM u GROUP BY ALL)
SELECT day, brand, wall_id, wallgroup_id, campaign_id, CAST(previous AS BIGINT) AS previous, CAST(current AS BIGINT) AS current,
       100.0 * (current - previous) / NULLIF(previous, 0) AS percent_change
FROM g WHERE day BETWEEN DATE '2021-06-02' AND DATE '2021-06-30'
