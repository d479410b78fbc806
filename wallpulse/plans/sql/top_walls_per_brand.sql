-- Ten walls with most wall impressions per brand on UTC day 2021-06-30.
WITH c AS (SELECT brand, wall_id, count(*) AS impressions FROM wall_events
           WHERE event_type = 'wall-impression' AND brand IS NOT NULL AND wall_id IS NOT NULL
             AND CAST(timezone('UTC', event_time) AS DATE) = DATE '2021-06-30'
           GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY impressions DESC, wall_id ASC) AS rank FROM c)
SELECT brand, CAST(rank AS INTEGER) AS rank, wall_id, impressions FROM r WHERE rank <= 10
