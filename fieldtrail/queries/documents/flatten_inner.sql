-- The product of each document's ports and tags.
-- uses: valid_documents
SELECT message_id, ID, name, port ->> 'name' AS fields_name,
       port ->> 'expression' AS fields_expression, unnest(tags) AS tags
FROM (
    SELECT message_id, tags, t ->> 'ID' AS ID, t ->> 'name' AS name,
           unnest(t -> '$.fields[*]') AS port
    FROM (SELECT message_id, tags, unnest(transformation_list) AS t FROM valid_documents))
