WITH runs AS (
    SELECT app_name, app_id, min(launch_ms) AS started_ms, count(*) AS tasks,
           sum(finish_ms - launch_ms)::BIGINT AS task_ms
    FROM (SELECT DISTINCT app_name, app_id, task_id, launch_ms, finish_ms FROM task_ends)
    GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER earlier AS baseline_runs,
           quantile_disc(task_ms, 0.5) OVER earlier AS baseline_ms
    FROM runs
    WINDOW earlier AS (
        PARTITION BY app_name ORDER BY started_ms, app_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN baseline_ms > 0 THEN task_ms / baseline_ms END AS ratio FROM compared
