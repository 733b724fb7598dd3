-- Every path with its ends.
-- uses: simple_paths
SELECT path, map_name, start_guid, end_guid, hops FROM simple_paths
