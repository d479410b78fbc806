-- Hour folders of June 2021 without any feed file.
WITH h AS (SELECT strftime(t, '%Y/%m/%d/%H') AS folder
           FROM generate_series(TIMESTAMP '2021-06-01 00:00:00', TIMESTAMP '2021-06-30 23:00:00', INTERVAL 1 HOUR) g(t))
SELECT folder FROM h WHERE folder NOT IN (SELECT DISTINCT substr(source_file, 11, 13) FROM feed_lines)
