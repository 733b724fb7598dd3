-- All pairs of maps whose footprints have a Jaccard similarity of at least 0.8.
-- uses: current_mentions
WITH footprints AS (
    SELECT map_id, guid, count(*) OVER (PARTITION BY map_id) AS size
    FROM (SELECT DISTINCT map_id, guid FROM current_mentions))
SELECT a.map_id AS map_a, b.map_id AS map_b, count(*) AS shared_columns,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM footprints a JOIN footprints b ON a.guid = b.guid AND a.map_id < b.map_id
GROUP BY a.map_id, b.map_id, a.size, b.size HAVING similarity >= 0.8
