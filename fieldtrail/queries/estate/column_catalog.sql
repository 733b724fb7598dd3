-- Each mentioned physical column with its variants and its newest type.
-- uses: current_mentions
SELECT guid, server_name, database_name, schema_name, table_name, column_name,
       count(DISTINCT map_id) OVER (PARTITION BY guid) AS maps,
       count(DISTINCT (data_type, data_precision, data_scale)) OVER (PARTITION BY guid) AS variants,
       variants > 1 AS has_conflict, data_type, data_precision, data_scale
FROM current_mentions
QUALIFY row_number() OVER (
    PARTITION BY guid ORDER BY update_time DESC, message_id DESC, id, field_id) = 1
