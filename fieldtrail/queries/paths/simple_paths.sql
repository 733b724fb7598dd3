-- Every path of 1 to 15 sound edges without a repeated vertex, with its steps.
-- uses: sound_edges
WITH RECURSIVE points AS (
    SELECT guid, {guid: guid, is_visible: is_visible, map: map_name,
                  layer: coalesce(layer_name, 'None'), name: column_name,
                  type: coalesce(data_type, 'None'), is_typed: data_type IS NOT NULL} AS step
    FROM stored_vertices),
walks AS (
    SELECT guid AS end_guid, [guid] AS guids, [step] AS steps FROM points
    UNION ALL
    SELECT dst, guids || [dst], steps || [step]
    FROM walks JOIN sound_edges ON src = end_guid JOIN points ON guid = dst
    WHERE len(guids) <= 15 AND NOT list_contains(guids, dst))
SELECT array_to_string(guids, '>') AS path, steps[1].map AS map_name, guids[1] AS start_guid,
       end_guid, (len(guids) - 1)::INT AS hops, steps,
       end_guid IN (SELECT src FROM sound_edges GROUP BY src HAVING count(*) = 1) AS is_checked
FROM walks WHERE len(guids) > 1
