-- The linked pairs of each current document that no column flow crosses.
-- uses: linked_pairs, current_documents, current_flows, steps, column_mentions
WITH opaque AS (
    SELECT message_id, id FROM steps ANTI JOIN column_mentions USING (message_id, id)
    WHERE layer IS DISTINCT FROM 'Expression')
SELECT map_id, src_id, src_layer, src_class, dst_id, dst_layer, dst_class,
       IF(s.id IS NULL, IF(d.id IS NULL, 'no_common_name', 'opaque_target'),
                        IF(d.id IS NULL, 'opaque_source', 'opaque_both')) AS cause
FROM linked_pairs p SEMI JOIN current_documents USING (message_id)
ANTI JOIN current_flows USING (message_id, src_id, dst_id)
LEFT JOIN opaque s ON s.message_id = p.message_id AND s.id = src_id
LEFT JOIN opaque d ON d.message_id = p.message_id AND d.id = dst_id
