-- Each downloaded file with the parts of its name and whether it is wanted.
-- uses: changed_assets
SELECT file_name, parts[1] AS asset_id, parts[2] AS asset_name, parts[3] AS asset_type,
       CASE WHEN parts IS NULL THEN 'bad_name'
            WHEN parts[1] IN (SELECT asset_id FROM changed_assets) THEN 'wanted'
            ELSE 'unwanted' END AS status,
       octet_length(content) AS size_bytes
FROM (
    SELECT *, CASE WHEN file_name LIKE '%.zip' AND len(string_split(file_name, '^')) = 3
                   THEN string_split(file_name[:-5], '^') END AS parts
    FROM export_packages)
