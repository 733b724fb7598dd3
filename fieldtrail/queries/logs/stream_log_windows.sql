-- Lines per source in hour-long windows that start every quarter hour.
-- uses: index_logs
SELECT window_start, source_name, count(*) AS line_count,
       count(*) FILTER (NOT is_record) AS unparsed,
       count(*) FILTER (regexp_full_match(data_text, '[45][0-9][0-9]')) AS failures,
       max(received_at) AS last_seen
FROM (
    SELECT *, to_timestamp((floor(epoch(received_at) / 900) - unnest([0, 1, 2, 3])) * 900)
                  AS window_start
    FROM index_logs)
GROUP BY ALL
