-- The latest listing of each mapping updated at or after the cursor.
SELECT *, count(*) OVER () AS run_assets
FROM (
    SELECT asset_id, listing_id, asset_path, updated_by, update_time FROM asset_listings
    WHERE asset_type = 'DTEMPLATE' AND update_time >= (
        SELECT coalesce(max(last_run), TIMESTAMPTZ '1900-03-01 12:00:00Z') FROM extract_cursor)
    QUALIFY row_number() OVER (
        PARTITION BY asset_id ORDER BY update_time DESC, listing_id DESC) = 1)
