-- The distinct pairs of transformations that a resolved link joins.
-- uses: transformation_lineage
SELECT DISTINCT message_id, map_id, src_id, src_layer, src_class, dst_id, dst_layer, dst_class
FROM transformation_lineage
