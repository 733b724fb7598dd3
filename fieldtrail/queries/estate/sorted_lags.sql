-- All lags in seconds of each arrival date, in ascending order.
-- uses: valid_documents
SELECT timezone('UTC', received_at)::DATE AS ingest_date,
       list_sort(list((epoch_us(received_at) - epoch_us(update_time)) / 1e6)) AS lags
FROM valid_documents GROUP BY 1
