-- The cursor before and after each poll, with the assets picked up and versions missed.
WITH versions AS (
    SELECT listed_at, asset_id, update_time,
           listed_at = min(listed_at) OVER (PARTITION BY asset_id, update_time) AS is_first
    FROM asset_listings WHERE asset_type = 'DTEMPLATE' AND update_time IS NOT NULL),
polls AS (
    SELECT listed_at, greatest(
        TIMESTAMPTZ '1900-03-01 12:00:00Z',
        (SELECT max(update_time) FROM versions v WHERE v.listed_at < p.listed_at)) AS cursor_before
    FROM (SELECT DISTINCT listed_at FROM asset_listings) p)
SELECT listed_at, cursor_before, greatest(cursor_before, max(update_time)) AS cursor_after,
       count(DISTINCT asset_id) FILTER (update_time >= cursor_before) AS changed_assets,
       count(DISTINCT (asset_id, update_time)) FILTER (is_first AND update_time < cursor_before)
           AS missed_versions
FROM polls LEFT JOIN versions USING (listed_at)
GROUP BY listed_at, cursor_before
