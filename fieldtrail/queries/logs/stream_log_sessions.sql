-- Runs of records per host and source without a pause of more than 300 seconds.
-- uses: index_logs
WITH pauses AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER (
        PARTITION BY host_name, source_name ORDER BY received_at)) AS pause
    FROM index_logs WHERE is_record),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300e6) OVER (
        PARTITION BY host_name, source_name ORDER BY received_at) AS session_no
    FROM pauses)
SELECT host_name, source_name, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS line_count,
       count(*) FILTER (regexp_full_match(data_text, '[45][0-9][0-9]')) AS failures
FROM numbered GROUP BY host_name, source_name, session_no
