-- Each message's document text and, if that is an object, its JSON without sigils in keys.
SELECT message_id, received_at, document_text,
       CASE WHEN TRY(json_type(document_text)) = 'OBJECT'
            THEN regexp_replace(document_text, '([{,]\s*")(?:\$\$|##)([^"\\]*"\s*:)', '\1\2', 'g')
       END AS plain
FROM (
    SELECT *, CASE WHEN TRY(json_type(payload)) = 'VARCHAR' THEN TRY(payload ->> '$')
                   ELSE payload END AS document_text
    FROM mapping_messages)
