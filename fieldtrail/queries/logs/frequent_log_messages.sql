-- The patterns that hold at least 2% of their source's lines.
-- uses: index_logs
SELECT source_name, regexp_replace(data_text, '[0-9]+', '#', 'g') AS pattern,
       count(*) AS line_count,
       (sum(count(*)) OVER (PARTITION BY source_name))::BIGINT AS source_lines
FROM index_logs WHERE source_name IS NOT NULL AND data_text IS NOT NULL
GROUP BY 1, 2 QUALIFY 50 * line_count >= source_lines
