-- The edges of the documents that were current on 16 March 2025.
-- uses: valid_documents, flow_edges
SELECT src, dst, kind, count(DISTINCT map_id) AS maps
FROM flow_edges
WHERE message_id IN (
    SELECT message_id FROM valid_documents WHERE received_at < TIMESTAMPTZ '2025-03-16 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY map_id ORDER BY update_time DESC, message_id DESC) = 1)
GROUP BY ALL
