WITH runs AS (
    SELECT DISTINCT app_name, app_id, task_id, launch_ms, finish_ms
    FROM task_ends WHERE finish_ms > launch_ms
), edges AS (
    SELECT app_name, app_id, launch_ms AS time_ms, 1 AS step, finish_ms - launch_ms AS took
    FROM runs
    UNION ALL
    SELECT app_name, app_id, finish_ms, -1, NULL FROM runs
), walked AS (
    SELECT *, sum(step) OVER (PARTITION BY app_name, app_id ORDER BY time_ms) AS running FROM edges
)
SELECT app_name, app_id, count(took) AS tasks, sum(took)::BIGINT AS task_ms,
       max(running)::BIGINT AS peak_running
FROM walked
GROUP BY ALL
