-- Per consumer and arrival date, the messages accepted and rejected and the rows written.
-- uses: archive_raw, valid_documents, column_lineage
WITH outcomes AS (
    SELECT timezone('UTC', received_at)::DATE AS ingest_date,
           message_id IN (SELECT message_id FROM archive_raw) AS is_archived,
           message_id IN (SELECT message_id FROM valid_documents) AS is_valid,
           (SELECT count(*) FROM column_lineage WHERE message_id = m.message_id) AS flows
    FROM mapping_messages m)
SELECT 'archive' AS consumer, ingest_date, count(*) FILTER (is_archived) AS accepted,
       count(*) FILTER (NOT is_archived) AS rejected, count(*) FILTER (is_archived) AS rows_written
FROM outcomes GROUP BY ingest_date
UNION ALL
SELECT 'lineage', ingest_date, count(*) FILTER (is_valid), count(*) FILTER (NOT is_valid),
       sum(flows)::BIGINT
FROM outcomes GROUP BY ingest_date
