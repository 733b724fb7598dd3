-- Each column downstream of a column that a map tagged pii reads, with the nearest one.
-- uses: current_flows, current_documents, merged_distances
SELECT guid, hops, origin AS marked_guid, table_name, column_name
FROM merged_distances
WHERE origin IN (
    SELECT src_data_guid FROM current_flows JOIN current_documents USING (message_id)
    WHERE len([tag FOR tag IN tags IF regexp_full_match(tag, '[pP][iI][iI]')]) > 0)
QUALIFY row_number() OVER (PARTITION BY guid ORDER BY hops, origin) = 1
