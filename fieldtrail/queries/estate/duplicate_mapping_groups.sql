-- Each map with the group of maps whose non-empty footprint equals its own.
-- uses: current_documents, current_mentions
WITH footprints AS (
    SELECT map_id, count(DISTINCT guid) AS footprint_columns,
           string_agg(DISTINCT guid, ',' ORDER BY guid) AS footprint
    FROM current_documents LEFT JOIN current_mentions USING (map_id) GROUP BY map_id)
SELECT map_id, min(map_id) OVER copies AS group_id, count(*) OVER copies AS group_size,
       footprint_columns
FROM footprints
WINDOW copies AS (PARTITION BY footprint, CASE WHEN footprint IS NULL THEN map_id END)
