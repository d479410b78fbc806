-- Walls seen for the first time per UTC day.
WITH r AS (SELECT wall_id, CAST(timezone('UTC', event_time) AS DATE) AS day FROM wall_events WHERE wall_id IS NOT NULL AND event_time IS NOT NULL),
     f AS (SELECT wall_id, min(day) AS day FROM r GROUP BY wall_id)
SELECT f.day, count(DISTINCT f.wall_id) AS new_walls, count(*) AS new_wall_events
FROM f JOIN r ON r.wall_id = f.wall_id AND r.day = f.day GROUP BY f.day
