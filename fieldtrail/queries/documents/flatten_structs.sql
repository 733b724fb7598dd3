-- Each valid document as dotted attributes, with lists left whole.
-- uses: valid_documents
WITH RECURSIVE members AS (
    SELECT message_id, NULL::VARCHAR AS attribute, plain::JSON AS value FROM valid_documents
    UNION ALL
    SELECT message_id, concat_ws('.', attribute, unnest(json_keys(value))), unnest(value -> '$.*')
    FROM members WHERE json_type(value) = 'OBJECT')
SELECT message_id, attribute,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS kind,
       CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN value::DOUBLE END AS number_value,
       CASE WHEN kind = 'list' THEN json_array_length(value)::INT END AS list_length,
       CASE WHEN kind = 'list' THEN value::VARCHAR END AS list_json
FROM members WHERE json_type(value) <> 'OBJECT'
