-- Each distinct valid document text with all the messages that carry it.
-- uses: valid_documents
SELECT md5(document_text) AS document_md5, map_id, update_time, list(message_id) AS message_ids
FROM valid_documents GROUP BY ALL
