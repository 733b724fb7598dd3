-- The distinct edges of all valid documents.
-- uses: flow_edges
SELECT src, dst, kind, min(update_time) AS first_seen, max(update_time) AS last_seen
FROM flow_edges GROUP BY ALL
