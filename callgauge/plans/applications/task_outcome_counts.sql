SELECT app_name, app_id, executor_id,
       count(*) FILTER (NOT failed) AS tasks_completed,
       count(*) FILTER (failed) AS tasks_failed
FROM task_ends
GROUP BY ALL
