-- The package and job name of each changed mapping.
-- uses: changed_assets
SELECT asset_id, string_split(asset_path, '/')[-1] AS asset_name,
       asset_id || '^' || asset_name || '^DTEMPLATE.zip' AS package_name,
       asset_id || '_' || asset_name || '_DTEMPLATE_05/04/2025 00:00:00' AS job_name,
       (package_name IN (SELECT file_name FROM export_packages WHERE octet_length(content) > 0))
           IS TRUE AS is_landed
FROM changed_assets
