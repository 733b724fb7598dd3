-- Each map's group of mutual dependants and the longest chain of groups before it.
-- uses: map_dependencies, current_documents
WITH RECURSIVE reach AS (
    SELECT map_id AS origin, map_id FROM current_documents
    UNION
    SELECT origin, reader_id FROM reach JOIN map_dependencies ON writer_id = map_id),
members AS (
    SELECT there.origin AS map_id, min(there.map_id) AS group_id, count(*) AS group_size
    FROM reach there JOIN reach back ON back.origin = there.map_id AND back.map_id = there.origin
    GROUP BY 1),
feeds AS (
    SELECT DISTINCT w.group_id AS earlier, r.group_id AS later
    FROM map_dependencies
    JOIN members w ON w.map_id = writer_id JOIN members r ON r.map_id = reader_id
    WHERE w.group_id <> r.group_id),
depths AS (
    SELECT group_id, 0 AS depth FROM members
    UNION
    SELECT later, depth + 1 FROM depths JOIN feeds ON earlier = group_id)
SELECT map_id, group_id, group_size, max(depth) AS wave
FROM members JOIN depths USING (group_id) GROUP BY ALL
