SELECT app_name, app_id, reason,
       count(*) AS tasks,
       count(DISTINCT executor_id) AS executors,
       count(DISTINCT stage_id) AS stages,
       sum(finish_ms - launch_ms)::BIGINT AS task_ms
FROM task_ends
GROUP BY ALL
