WITH added AS (
    SELECT app_id, executor_id, max(total_cores) AS cores, min(time_ms) AS added_ms
    FROM executor_changes
    WHERE kind = 'added'
    GROUP BY ALL
), removed AS (
    SELECT app_id, executor_id, min(time_ms) AS removed_ms
    FROM executor_changes JOIN added USING (app_id, executor_id)
    WHERE kind = 'removed' AND time_ms >= added_ms
    GROUP BY ALL
), last_seen AS (
    SELECT app_id, max(time_ms) AS seen_ms
    FROM (SELECT app_id, time_ms FROM executor_changes
          UNION ALL SELECT app_id, finish_ms FROM task_ends)
    GROUP BY ALL
), work AS (
    SELECT app_id, executor_id, sum(finish_ms - launch_ms) AS worked
    FROM (SELECT DISTINCT app_id, executor_id, task_id, launch_ms, finish_ms FROM task_ends)
    GROUP BY ALL
)
SELECT app_id, executor_id, cores, added_ms,
       coalesce(removed_ms, seen_ms) AS ended_ms,
       coalesce(worked, 0)::BIGINT AS busy_ms,
       CASE WHEN cores * (ended_ms - added_ms) > 0
            THEN busy_ms / (cores * (ended_ms - added_ms)) END AS utilization
FROM added
JOIN last_seen USING (app_id)
LEFT JOIN removed USING (app_id, executor_id)
LEFT JOIN work USING (app_id, executor_id)
