WITH events AS MATERIALIZED (
    SELECT log_dir, line_no,
           CASE WHEN json_valid(line) THEN line::JSON END AS body,
           CASE WHEN json_type(body, '$.Event') = 'VARCHAR' THEN body ->> '$.Event' END AS event
    FROM event_log_lines
), applications AS (
    SELECT log_dir, body ->> 'App Name' AS app_name, body ->> 'App ID' AS app_id
    FROM events
    WHERE event LIKE '%ApplicationStart'
    QUALIFY row_number() OVER (PARTITION BY log_dir ORDER BY line_no) = 1
), tasks AS (
    SELECT log_dir,
           count(*) AS ended,
           count(*) FILTER ((body -> '/Task Info/Failed')::VARCHAR = 'true') AS failed,
           sum((body ->> '/Task Info/Finish Time')::BIGINT
               - (body ->> '/Task Info/Launch Time')::BIGINT) AS took,
           sum((body ->> '/Task Metrics/Executor CPU Time')::BIGINT) AS cpu,
           sum((body ->> '/Task Metrics/JVM GC Time')::BIGINT) AS gc,
           sum((body ->> '/Task Metrics/Disk Bytes Spilled')::BIGINT) AS spilled
    FROM events
    WHERE event LIKE '%TaskEnd'
    GROUP BY log_dir
), executors AS (
    SELECT log_dir, max(live) AS peak
    FROM (SELECT log_dir, sum(if(event LIKE '%Added', 1, -1))
                              OVER (PARTITION BY log_dir ORDER BY line_no) AS live
          FROM events
          WHERE event LIKE '%ExecutorAdded' OR event LIKE '%ExecutorRemoved')
    GROUP BY log_dir
), executions AS (
    SELECT log_dir, count(*) AS finished, sum(end_ms - start_ms) AS lasted
    FROM (SELECT log_dir,
                 min((body ->> 'time')::BIGINT) FILTER (event LIKE '%Start') AS start_ms,
                 min((body ->> 'time')::BIGINT) FILTER (event LIKE '%End') AS end_ms
          FROM events
          WHERE (event LIKE '%SQLExecutionStart' OR event LIKE '%SQLExecutionEnd')
            AND (body ->> 'executionId') IS NOT NULL
          GROUP BY log_dir, body ->> 'executionId')
    WHERE end_ms >= start_ms
    GROUP BY log_dir
)
SELECT log_dir, app_name, app_id,
       coalesce(ended - failed, 0) AS tasks_completed,
       coalesce(failed, 0) AS tasks_failed,
       coalesce(took, 0)::BIGINT AS task_ms,
       coalesce(cpu, 0)::BIGINT AS cpu_ns,
       coalesce(gc, 0)::BIGINT AS gc_ms,
       coalesce(spilled, 0)::BIGINT AS disk_spilled,
       greatest(peak, 0)::BIGINT AS max_executors,
       coalesce(finished, 0) AS sql_executions,
       coalesce(lasted, 0)::BIGINT AS sql_ms
FROM (SELECT DISTINCT log_dir FROM events)
LEFT JOIN applications USING (log_dir)
LEFT JOIN tasks USING (log_dir)
LEFT JOIN executors USING (log_dir)
LEFT JOIN executions USING (log_dir)
