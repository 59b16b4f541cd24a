WITH removed AS (
    SELECT app_id, executor_id,
           CASE WHEN reason IS NOT NULL
                THEN regexp_replace(split_part(reason, chr(10), 1), '[0-9]+', '#', 'g') END AS cause
    FROM executor_changes
    WHERE kind = 'removed'
    QUALIFY row_number() OVER (
        PARTITION BY app_id, executor_id ORDER BY time_ms, cause NULLS FIRST) = 1
), lost AS (
    SELECT app_id, executor_id, task_id, max(finish_ms - launch_ms) AS took
    FROM task_ends WHERE reason IN ('ExecutorLostFailure', 'Resubmitted') GROUP BY ALL
)
SELECT cause, count(DISTINCT (app_id, executor_id)) AS executors, count(DISTINCT app_id) AS apps,
       count(took) AS lost_tasks, coalesce(sum(took), 0)::BIGINT AS lost_task_ms
FROM removed LEFT JOIN lost USING (app_id, executor_id)
GROUP BY cause
