-- The distinct links of each valid document.
-- uses: valid_documents
SELECT DISTINCT message_id, map_id, map_name, map_path, project_name,
       l ->> 'ID' AS link_id, l ->> 'class' AS link_class, l ->> 'name' AS link_name,
       l ->> '$.fromTransformation.ID' AS from_id, l ->> '$.fromTransformation.class' AS from_class,
       l ->> '$.fromGroup.ID' AS from_group_id, l ->> '$.fromGroup.class' AS from_group_class,
       l ->> '$.toTransformation.ID' AS to_id, l ->> '$.toTransformation.class' AS to_class,
       l ->> '$.toGroup.ID' AS to_group_id, l ->> '$.toGroup.class' AS to_group_class
FROM (SELECT *, unnest(link_list) AS l FROM valid_documents)
