-- Each distinct stored edge with its ends looked up.
SELECT src, dst, count(*) AS copies,
       IF(s.guid IS NULL, IF(d.guid IS NULL, 'neither', 'no_src'),
                          IF(d.guid IS NULL, 'no_dst', 'sound')) AS status,
       s.map_name AS src_map, s.column_name AS src_column,
       d.map_name AS dst_map, d.column_name AS dst_column
FROM stored_edges
LEFT JOIN stored_vertices s ON s.guid = src
LEFT JOIN stored_vertices d ON d.guid = dst
GROUP BY ALL
