WITH batches AS (
    SELECT app_name, stream_name,
           max(coalesce(list_sum([s.input_rows FOR s IN sources]), 0)) AS taken,
           max(coalesce(list_sum([s.rows_dropped FOR s IN state_operators]), 0)) AS dropped
    FROM stream_progress
    GROUP BY app_name, stream_name, query_id, batch_id
)
SELECT app_name, stream_name,
       count(*) AS batches,
       count(*) FILTER (dropped > 0) AS lossy_batches,
       sum(taken)::BIGINT AS input_rows,
       sum(dropped)::BIGINT AS dropped_rows,
       100 * sum(dropped) / nullif(sum(taken), 0) AS loss_pct
FROM batches
GROUP BY ALL
