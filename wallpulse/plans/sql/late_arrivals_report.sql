-- Per arrival hour folder: events, late events and the longest lag in seconds.
SELECT substr(source_file, 1, 13) AS folder, count(*) AS events,
       CAST(count_if(event_time IS NOT NULL AND strptime(substr(source_file, 1, 13), '%Y/%m/%d/%H')
             >= date_trunc('hour', timezone('UTC', event_time)) + INTERVAL 2 HOUR) AS BIGINT) AS late_events,
       CAST(floor(max(epoch_ms(arrived_at) - epoch_ms(event_time)) / 1000) AS BIGINT) AS max_lag_seconds
FROM wall_events GROUP BY 1
