-- The type variants of the physical columns that have more than one.
-- uses: column_mentions
SELECT *, last_seen = max(last_seen) OVER (PARTITION BY guid) AS is_latest
FROM (
    SELECT guid, data_type, data_precision, data_scale, table_name, column_name,
           min(update_time) AS first_seen, max(update_time) AS last_seen,
           count(DISTINCT message_id) AS messages
    FROM column_mentions GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY guid) > 1
