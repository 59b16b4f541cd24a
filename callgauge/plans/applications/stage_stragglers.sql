WITH tasks AS (
    SELECT app_id, stage_id, stage_attempt, task_id, max(finish_ms - launch_ms) AS took
    FROM task_ends
    WHERE reason = 'Success'
    GROUP BY ALL
), medians AS (
    SELECT app_id, stage_id, stage_attempt,
           list(took ORDER BY took)[(count(*) + 1) // 2] AS median_ms
    FROM tasks
    GROUP BY ALL
)
SELECT app_id, stage_id, stage_attempt, count(*) AS tasks, median_ms, max(took) AS max_ms,
       count(*) FILTER (took > 3 * median_ms) AS stragglers,
       first(task_id ORDER BY took DESC, task_id) AS slowest_task_id
FROM tasks JOIN medians USING (app_id, stage_id, stage_attempt)
GROUP BY ALL
