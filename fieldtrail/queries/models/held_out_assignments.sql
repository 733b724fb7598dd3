-- The hand-assigned targets of held-out maps, with their labels and candidates.
-- uses: current_flows
SELECT m.map_id, m.src_id, m.dst_id, m.dst_field_id, m.dst_column,
       list(DISTINCT m.src_column) AS labels, list(DISTINCT c.dst_column) AS candidates
FROM current_flows m JOIN current_flows c ON c.map_id = m.map_id AND c.dst_id = m.src_id
WHERE m.rule = 'manual' AND c.rule IN ('into_expression', 'inside_expression')
  AND md5(m.map_id)[1] IN ('0', '1', '2', '3')
GROUP BY ALL
