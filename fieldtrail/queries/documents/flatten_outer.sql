-- The product of each document's tags, connections and links; an empty list gives nulls.
-- uses: valid_documents
SELECT message_id, tag AS tags,
       c ->> 'federatedId' AS connections_federatedId,
       c ->> 'name' AS connections_name,
       c ->> 'host' AS connections_host,
       c ->> 'database' AS connections_database,
       c ->> 'schema' AS connections_schema,
       c ->> 'type' AS connections_type,
       l ->> '$.ID' AS map_content_links_ID,
       l ->> '$.class' AS map_content_links_class,
       l ->> '$.name' AS map_content_links_name,
       l ->> '$.fromGroup.ID' AS map_content_links_fromGroup_ID,
       l ->> '$.fromGroup.class' AS map_content_links_fromGroup_class,
       l ->> '$.fromTransformation.ID' AS map_content_links_fromTransformation_ID,
       l ->> '$.fromTransformation.class' AS map_content_links_fromTransformation_class,
       l ->> '$.toGroup.ID' AS map_content_links_toGroup_ID,
       l ->> '$.toGroup.class' AS map_content_links_toGroup_class,
       l ->> '$.toTransformation.ID' AS map_content_links_toTransformation_ID,
       l ->> '$.toTransformation.class' AS map_content_links_toTransformation_class
FROM (
    SELECT message_id, tag, c, unnest(IF(len(link_list) > 0, link_list, [NULL])) AS l
    FROM (
        SELECT *, unnest(IF(len(connection_list) > 0, connection_list, [NULL])) AS c
        FROM (SELECT *, unnest(IF(len(tags) > 0, tags, [NULL])) AS tag FROM valid_documents)))
