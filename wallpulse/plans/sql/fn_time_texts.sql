-- Each distinct event time with epoch milliseconds, ISO text and day folder.
SELECT DISTINCT timezone('UTC', event_time) AS event_time, epoch_ms(event_time) AS epoch_millis,
       strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_text,
       strftime(timezone('UTC', event_time), '%Y/%m/%d') AS day_folder
FROM wall_events WHERE event_time IS NOT NULL
