-- Each stored vertex with the least GUID and the size of its island.
-- uses: sound_edges
WITH RECURSIVE both_ways AS (
    SELECT src, dst FROM sound_edges UNION SELECT dst, src FROM sound_edges),
labels(guid, component) USING KEY (guid) AS (
    SELECT guid, guid FROM stored_vertices
    UNION ALL
    SELECT dst, min(l.component)
    FROM labels l JOIN both_ways ON src = l.guid JOIN recurring.labels known ON known.guid = dst
    WHERE l.component < known.component GROUP BY dst)
SELECT guid, component, count(*) OVER island AS component_size,
       count(*) FILTER (NOT is_map) OVER island AS physical_columns
FROM labels JOIN stored_vertices USING (guid)
WINDOW island AS (PARTITION BY component)
