WITH sizes AS (
    SELECT query_id, batch_id,
           max(list_sum([s.rows_total FOR s IN state_operators]))::BIGINT AS size,
           max(coalesce(list_sum([s.rows_updated FOR s IN state_operators]), 0)) AS updates
    FROM stream_progress
    WHERE list_count([s.rows_total FOR s IN state_operators]) > 0
    GROUP BY ALL
)
SELECT query_id,
       count(*) AS batches,
       arg_min(size, batch_id) AS first_rows,
       arg_max(size, batch_id) AS last_rows,
       max(size) AS peak_rows,
       sum(updates)::BIGINT AS updated_rows,
       (last_rows - first_rows) / nullif(batches - 1, 0) AS growth_per_batch
FROM sizes
GROUP BY query_id
