-- Each map name's longest mismatch path and its number of mismatch paths.
-- uses: type_mismatch_paths
SELECT map_name, path, hops, data_types, count(*) OVER (PARTITION BY map_name) AS mismatch_paths
FROM type_mismatch_paths
QUALIFY row_number() OVER (PARTITION BY map_name ORDER BY hops DESC, path) = 1
