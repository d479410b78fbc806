-- Per report day and event type: rows the day filter selects, read by the scan or missed.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2021-06-01', DATE '2021-06-30', INTERVAL 1 DAY) t(d)),
sel AS (SELECT days.day, e.* FROM days JOIN wall_events e
          ON e.presto_ts BETWEEN strftime(days.day, '%Y-%m-%d') AND strftime(days.day, '%Y-%m-%d') || ' 24:00:00')
SELECT day, event_type,
  CAST(count_if(substr(source_file, 1, 10) = strftime(day, '%Y/%m/%d')
        OR substr(source_file, 1, 13) = strftime(day - 1, '%Y/%m/%d') || '/23'
        OR substr(source_file, 1, 13) = strftime(day + 1, '%Y/%m/%d') || '/00') AS BIGINT) AS in_scan,
  CAST(count_if(NOT (substr(source_file, 1, 10) = strftime(day, '%Y/%m/%d')
        OR substr(source_file, 1, 13) = strftime(day - 1, '%Y/%m/%d') || '/23'
        OR substr(source_file, 1, 13) = strftime(day + 1, '%Y/%m/%d') || '/00')) AS BIGINT) AS missed
FROM sel GROUP BY ALL
