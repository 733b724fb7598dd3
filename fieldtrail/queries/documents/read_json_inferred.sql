-- Every path at which a valid document has a scalar, with its type and counts.
-- uses: valid_documents
SELECT regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS leaf_path,
       CASE WHEN bool_and(node.type = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(node.type IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(DISTINCT message_id) AS documents, count(*) AS value_count
FROM (SELECT message_id, plain FROM valid_documents), json_tree(plain) AS node
WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY 1
