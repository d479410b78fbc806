-- Event types other than the five known ones.
SELECT event_type, count(*) AS events, min(timezone('UTC', event_time)) AS first_seen, max(timezone('UTC', event_time)) AS last_seen
FROM wall_events
WHERE event_type IS NULL OR event_type NOT IN ('wall-impression', 'product-impression', 'product-click', 'post-impression', 'post-click')
GROUP BY event_type
