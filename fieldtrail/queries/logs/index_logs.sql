-- Each distinct message that holds a line, with the fields of its record.
SELECT message_id, host_name, received_at, timezone('UTC', received_at)::DATE AS log_date, log_text,
       (TRY(json_type(log_text)) = 'OBJECT') IS TRUE AS is_record,
       TRY(log_text ->> '$.date') AS process_start, TRY(log_text ->> '$.source') AS source_name,
       TRY(log_text ->> '$.data') AS data_text
FROM (
    SELECT DISTINCT message_id, host_name, received_at, TRY(payload ->> '$') AS log_text
    FROM log_messages WHERE TRY(json_type(payload)) = 'VARCHAR')
