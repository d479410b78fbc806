-- Per campaign: first and last event, active days, events and distinct brands.
SELECT campaign_id, min(timezone('UTC', event_time)) AS first_event, max(timezone('UTC', event_time)) AS last_event,
       count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS active_days, count(*) AS events, count(DISTINCT brand) AS brands
FROM wall_events WHERE campaign_id IS NOT NULL GROUP BY campaign_id
