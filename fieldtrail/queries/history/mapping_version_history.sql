-- Each version of each map with its period of validity.
-- uses: valid_documents
SELECT *, row_number() OVER history AS version_no, lead(update_time) OVER history AS valid_to,
       first_received > min(first_received) OVER (PARTITION BY map_id ORDER BY update_time DESC)
           AS arrived_late
FROM (
    SELECT map_id, update_time, message_id, map_name, updated_by,
           count(*) OVER same_version AS copies,
           min(received_at) OVER same_version AS first_received
    FROM valid_documents
    WINDOW same_version AS (PARTITION BY map_id, update_time)
    QUALIFY message_id = max(message_id) OVER same_version)
WINDOW history AS (PARTITION BY map_id ORDER BY update_time)
