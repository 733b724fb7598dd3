-- The flows per source and target provider and type.
-- uses: physical_column_flows
SELECT s.provider AS src_provider, src_type, d.provider AS dst_provider, dst_type,
       count(*) AS flows, count(DISTINCT dst_guid) AS target_columns,
       count(*) / sum(count(*)) OVER (PARTITION BY s.provider, src_type) AS share,
       src_type IS DISTINCT FROM dst_type AS is_mismatch
FROM physical_column_flows
JOIN stored_vertices s ON s.guid = src_guid
JOIN stored_vertices d ON d.guid = dst_guid
GROUP BY 1, 2, 3, 4
