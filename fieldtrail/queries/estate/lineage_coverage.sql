-- Per project, the share of target fields that lineage explains.
-- uses: current_documents, current_flows, target_fields, unfed_target_columns
SELECT project_name, count(*) AS maps, count(*) FILTER (flows = 0) AS maps_without_lineage,
       sum(flows)::BIGINT AS lineage_rows, sum(manual)::BIGINT AS manual_rows,
       sum(targets)::BIGINT AS target_fields, sum(unfed)::BIGINT AS unfed_fields,
       sum(targets - unfed) / nullif(sum(targets), 0) AS coverage
FROM (
    SELECT project_name,
           (SELECT count(*) FROM current_flows WHERE map_id = d.map_id) AS flows,
           (SELECT count(*) FROM current_flows
            WHERE map_id = d.map_id AND rule = 'manual') AS manual,
           (SELECT count(*) FROM target_fields WHERE map_id = d.map_id) AS targets,
           (SELECT count(*) FROM unfed_target_columns WHERE map_id = d.map_id) AS unfed
    FROM current_documents d)
GROUP BY project_name
