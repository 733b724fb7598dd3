-- Twenty iterations of PageRank against the direction of flow.
-- uses: sound_edges
WITH RECURSIVE fed AS (
    SELECT guid, (SELECT count(*) FROM sound_edges WHERE dst = guid) AS feeders,
           count(*) OVER () AS total
    FROM stored_vertices),
scores AS (
    SELECT 0 AS iteration, guid, 1 / total AS score FROM fed
    UNION ALL
    SELECT iteration + 1, guid, sum(part)
    FROM (
        SELECT iteration, guid,
               (0.15 + 0.85 * sum(IF(feeders = 0, score, 0)) OVER ()) / total AS part
        FROM scores JOIN fed USING (guid)
        UNION ALL
        SELECT iteration, src, 0.85 * score / feeders
        FROM scores JOIN fed USING (guid) JOIN sound_edges ON dst = guid)
    WHERE iteration < 20 GROUP BY ALL)
SELECT guid, is_map, table_name, column_name, score
FROM scores JOIN stored_vertices USING (guid) WHERE iteration = 20
