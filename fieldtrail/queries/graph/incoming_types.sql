-- Each vertex's type at the first end of the last document that gives it.
-- uses: vertex_candidates
SELECT guid, data_type AS new_type, data_precision AS new_precision, data_scale AS new_scale,
       message_id
FROM vertex_candidates
QUALIFY row_number() OVER (
    PARTITION BY guid
    ORDER BY update_time DESC, map_id DESC, message_id DESC,
             side, rule_number, layer_name NULLS FIRST,
             data_type NULLS FIRST, data_precision NULLS FIRST, data_scale NULLS FIRST,
             table_name NULLS FIRST) = 1
