-- Hourly line counts from 22 March 2025 on, scored against the days before.
-- uses: index_logs
WITH counts AS (
    SELECT source_name, log_date, hour(timezone('UTC', received_at)) AS hour, count(*) AS lines
    FROM index_logs GROUP BY ALL),
grid AS (
    SELECT source_name, log_date, hour, coalesce(lines, 0) AS line_count
    FROM (
        SELECT *, unnest(range(24)) AS hour
        FROM (
            SELECT source_name, unnest((SELECT list(DISTINCT log_date) FROM counts)) AS log_date
            FROM (SELECT DISTINCT source_name FROM counts WHERE source_name IS NOT NULL)))
    LEFT JOIN counts USING (source_name, log_date, hour)),
profile AS (
    SELECT source_name, hour, avg(line_count) AS expected, stddev_pop(line_count) AS spread
    FROM grid WHERE log_date < DATE '2025-03-22' GROUP BY ALL)
SELECT source_name, to_timestamp(epoch(log_date) + 3600 * hour) AS hour_start, line_count,
       expected, spread, (line_count - expected) / greatest(spread, 1) AS score,
       (round(abs(score), 6) > 3) IS TRUE AS is_anomaly
FROM grid LEFT JOIN profile USING (source_name, hour) WHERE log_date >= DATE '2025-03-22'
