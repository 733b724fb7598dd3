-- The true number of distinct columns per project and day, per project and in all.
-- uses: valid_documents, column_mentions
SELECT ['day', 'project', NULL, 'all'][grouping(project_name, update_date) + 1] AS grain,
       project_name, update_date,
       count(DISTINCT message_id) AS documents, count(DISTINCT guid) AS distinct_columns
FROM (
    SELECT message_id, d.project_name, timezone('UTC', d.update_time)::DATE AS update_date, guid
    FROM valid_documents d LEFT JOIN column_mentions USING (message_id))
GROUP BY ROLLUP (project_name, update_date)
