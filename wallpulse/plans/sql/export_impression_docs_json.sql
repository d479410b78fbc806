-- The latest stored document per result key, under the names of the document database.
SELECT doc_id AS _id, brand AS BRAND, wall_id AS WALL_ID, wallgroup_id AS WALLGROUP_ID, campaign_id AS CAMPAIGN_ID, event_type AS EVENT_TYPE,
       strftime(timezone('UTC', window_start), '%Y-%m-%dT%H:%M:%S.%gZ') AS ISOTIMESTAMP, impressions AS IMPRESSIONS
FROM impression_docs
QUALIFY row_number() OVER (PARTITION BY brand, wall_id, wallgroup_id, campaign_id, window_start ORDER BY written_at DESC, batch_id DESC, doc_id DESC) = 1
