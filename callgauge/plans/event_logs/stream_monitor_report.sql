WITH events AS MATERIALIZED (
    SELECT log_dir, line_no,
           CASE WHEN json_valid(line) THEN line::JSON END AS body,
           CASE WHEN json_type(body, '$.Event') = 'VARCHAR' THEN body ->> '$.Event' END AS event
    FROM event_log_lines
), applications AS (
    SELECT log_dir, body ->> 'App Name' AS app_name, body ->> 'App ID' AS app_id
    FROM events
    WHERE event LIKE '%ApplicationStart'
    QUALIFY row_number() OVER (PARTITION BY log_dir ORDER BY line_no) = 1
), reports AS (
    SELECT log_dir, line_no, event, body ->> 'exception' AS error_text,
           event LIKE '%QueryProgressEvent' AS is_batch,
           if(is_batch, body ->> '$.progress.id', body ->> 'id') AS query_id,
           if(is_batch, body ->> '$.progress.name', body ->> 'name') AS name,
           list_sum((body ->> '$.progress.sources[*].numInputRows')::BIGINT[]) AS taken,
           list_sum((body ->> '$.progress.sources[*].inputRowsPerSecond')::DOUBLE[]) AS came,
           list_sum((body ->> '$.progress.sources[*].processedRowsPerSecond')::DOUBLE[]) AS went
    FROM events
    WHERE regexp_matches(event, 'Query(Started|Progress|Terminated)Event$')
)
SELECT log_dir, query_id, app_name,
       arg_min(name, line_no) AS stream_name,
       count(*) FILTER (is_batch) AS batches,
       coalesce(sum(taken) FILTER (is_batch), 0)::BIGINT AS input_rows,
       avg(round_even(if(isfinite(came), came, 0), 0)) FILTER (is_batch) AS mean_input_rate,
       avg(round_even(if(isfinite(went), went, 0), 0)) FILTER (is_batch) AS mean_processed_rate,
       count(*) FILTER (event LIKE '%StartedEvent') AS starts,
       count(error_text) FILTER (event LIKE '%TerminatedEvent') AS failures
FROM reports LEFT JOIN applications USING (log_dir)
WHERE query_id IS NOT NULL
GROUP BY ALL
