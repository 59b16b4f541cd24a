WITH objects AS (
    SELECT log_dir, CASE WHEN json_valid(line) THEN line END AS line FROM event_log_lines
), tasks AS (
    SELECT log_dir, line ->> '$."Task Info"."Executor ID"' AS executor_id,
           (line ->> '$."Task Info"."Finish Time"')::BIGINT AS finish_ms,
           finish_ms - (line ->> '$."Task Info"."Launch Time"')::BIGINT AS took,
           coalesce((line ->> '$."Task Info".Failed') = 'true', false) AS failed
    FROM objects
    WHERE ends_with(line ->> '$.Event', 'TaskEnd')
)
SELECT log_dir, executor_id, time_bucket(INTERVAL 1 HOUR, epoch_ms(finish_ms)) AS hour_start,
       count(*) FILTER (NOT failed) AS tasks_completed, count(*) FILTER (failed) AS tasks_failed,
       sum(took)::BIGINT AS task_ms, max(took) AS max_task_ms
FROM tasks
GROUP BY ALL
