-- Each wall's share of its brand's daily wall impressions.
WITH c AS (SELECT brand, CAST(timezone('UTC', event_time) AS DATE) AS day, wall_id, count(*) AS impressions FROM wall_events
           WHERE event_type = 'wall-impression' AND event_time IS NOT NULL AND brand IS NOT NULL AND wall_id IS NOT NULL
           GROUP BY ALL)
SELECT brand, day, wall_id, impressions, impressions / sum(impressions) OVER (PARTITION BY brand, day) AS share FROM c
