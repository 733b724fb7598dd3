-- Each listed mapping version with the messages that carried it.
-- uses: valid_documents
SELECT asset_id, v.update_time, first_listed, count(message_id) AS messages,
       min(received_at) AS first_received,
       (epoch_us(min(received_at)) - epoch_us(v.update_time)) / 1e6 AS lag_seconds,
       count(message_id) > 0 AS is_published
FROM (
    SELECT asset_id, update_time, min(listed_at) AS first_listed FROM asset_listings
    WHERE asset_type = 'DTEMPLATE' AND update_time IS NOT NULL GROUP BY ALL) v
LEFT JOIN valid_documents d ON d.map_id = asset_id AND d.update_time = v.update_time
GROUP BY 1, 2, 3
