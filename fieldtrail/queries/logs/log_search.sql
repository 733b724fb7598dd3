-- The lines that hold the words export and timeout.
-- uses: index_logs
SELECT message_id, host_name, received_at, source_name, matched_text,
       len([word FOR word IN words IF word IN ('export', 'timeout')])::INT AS hits
FROM (
    SELECT *, [lower(word) FOR word IN regexp_extract_all(matched_text, '[A-Za-z0-9]+')] AS words
    FROM (SELECT *, IF(is_record, data_text, log_text) AS matched_text FROM index_logs))
WHERE list_has_all(words, ['export', 'timeout'])
