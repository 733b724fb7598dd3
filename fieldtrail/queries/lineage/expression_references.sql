-- The tokens of each current formula and what they refer to.
-- uses: ports, current_documents, linked_pairs, physical_fields
WITH occurrences AS (
    SELECT message_id, map_id, transformation_id, port_id,
           unnest(regexp_extract_all(regexp_replace(expression, $q$'[^']*('|$)$q$, ' ', 'g'),
                                     '[\pL\pM0-9_$]+\(?')) AS found
    FROM ports SEMI JOIN current_documents USING (message_id) WHERE layer_name = 'Expression'),
tokens AS (
    SELECT message_id, map_id, transformation_id, port_id, rtrim(found, '(') AS token,
           count(*)::INT AS uses, bool_or(found LIKE '%(') AS is_call
    FROM occurrences WHERE NOT regexp_matches(found, '^[0-9]') GROUP BY ALL),
entering AS (
    SELECT DISTINCT p.message_id, dst_id AS transformation_id, native_name AS token,
           true AS is_column
    FROM linked_pairs p
    JOIN physical_fields f ON f.message_id = p.message_id AND f.transformation_id = src_id),
declared AS (
    SELECT DISTINCT message_id, transformation_id, port_name AS token, true AS is_port FROM ports)
SELECT map_id, transformation_id, port_id, token, uses,
       CASE WHEN starts_with(token, '$$') THEN 'parameter' WHEN is_call THEN 'function'
            WHEN is_column THEN 'column' WHEN is_port THEN 'port' ELSE 'unknown' END AS kind
FROM tokens
LEFT JOIN entering USING (message_id, transformation_id, token)
LEFT JOIN declared USING (message_id, transformation_id, token)
