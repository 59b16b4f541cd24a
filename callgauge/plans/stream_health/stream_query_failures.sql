WITH failures AS (
    SELECT query_id, run_id, time_ms AS failed_ms,
           string_split(error_text, chr(10))[1] AS error_line
    FROM stream_lifecycle
    WHERE kind = 'terminated' AND error_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id, run_id ORDER BY time_ms, error_line) = 1
), followed AS (
    SELECT *,
           (SELECT max(batch_id) FROM stream_progress AS report
            WHERE report.query_id = failure.query_id
              AND report.run_id = failure.run_id) AS last_batch_id,
           (SELECT min(time_ms) FROM stream_lifecycle AS other
            WHERE other.kind = 'started' AND other.query_id = failure.query_id
              AND other.run_id <> failure.run_id AND other.time_ms >= failed_ms) AS restarted_ms
    FROM failures AS failure
)
SELECT *, restarted_ms - failed_ms AS downtime_ms
FROM followed
