-- The pairs of maps in which the first writes columns that the second reads.
-- uses: current_flows
SELECT w.map_id AS writer_id, r.map_id AS reader_id,
       count(DISTINCT w.dst_data_guid) AS shared_columns,
       w.project_name AS writer_project, r.project_name AS reader_project,
       w.project_name IS DISTINCT FROM r.project_name AS is_cross_project
FROM current_flows w JOIN current_flows r ON r.src_data_guid = w.dst_data_guid
WHERE w.dst_role = 'Target' AND r.src_role = 'Source' AND w.map_id <> r.map_id
GROUP BY ALL
