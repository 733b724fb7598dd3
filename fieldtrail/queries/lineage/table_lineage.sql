-- The shortest chain of links between two tables through steps that hold none.
-- uses: transformation_lineage, current_documents, steps
WITH RECURSIVE hops AS (
    SELECT DISTINCT message_id, src_id, src_table, dst_id, dst_table
    FROM transformation_lineage SEMI JOIN current_documents USING (message_id)),
chains AS (
    SELECT message_id, src_id, dst_id, dst_table, [dst_id] AS passed
    FROM hops WHERE src_table IS NOT NULL
    UNION ALL
    SELECT c.message_id, c.src_id, h.dst_id, h.dst_table, passed || [h.dst_id]
    FROM chains c JOIN hops h ON h.message_id = c.message_id AND h.src_id = c.dst_id
    WHERE c.dst_table IS NULL AND NOT list_contains(passed, h.dst_id))
SELECT s.map_id, s.server_name AS src_server, s.database_name AS src_database,
       s.schema_name AS src_schema, s.table_name AS src_table,
       d.server_name AS dst_server, d.database_name AS dst_database,
       d.schema_name AS dst_schema, d.table_name AS dst_table, min(len(passed))::INT AS link_count
FROM chains c
JOIN steps s ON s.message_id = c.message_id AND s.id = src_id
JOIN steps d ON d.message_id = c.message_id AND d.id = dst_id
WHERE d.table_name IS NOT NULL
GROUP BY ALL
