SELECT host, date_trunc('hour', epoch_ms(finish_ms)) AS hour_start,
       count(*) FILTER (NOT failed) AS tasks_completed,
       count(*) FILTER (failed) AS tasks_failed,
       sum(finish_ms - launch_ms)::BIGINT AS task_ms,
       max(finish_ms - launch_ms) AS max_task_ms
FROM task_ends
GROUP BY ALL
