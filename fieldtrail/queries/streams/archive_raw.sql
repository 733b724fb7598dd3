-- The name, digest and size of every message that has a text map name.
-- uses: decoded_messages
SELECT message_id, plain ->> 'mapName' AS map_name, arrival::DATE AS ingest_date,
       map_name || strftime(arrival, '/%Y-%m-%d/') || map_name
           || strftime(arrival, '_%H-%M-%S.json') AS archive_name,
       md5(document_text) AS document_md5, strlen(document_text) AS document_bytes
FROM (SELECT *, timezone('UTC', received_at) AS arrival FROM decoded_messages)
WHERE json_type(plain, '$.mapName') = 'VARCHAR'
