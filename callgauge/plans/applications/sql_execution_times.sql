WITH executions AS (
    SELECT app_name, app_id,
           min(time_ms) FILTER (kind = 'start') AS start_ms,
           min(time_ms) FILTER (kind = 'end') AS end_ms,
           CASE WHEN end_ms >= start_ms THEN end_ms - start_ms END AS took
    FROM sql_events
    WHERE kind IN ('start', 'end')
    GROUP BY app_name, app_id, execution_id
)
SELECT app_name, app_id,
       count(took) AS finished,
       count(*) - count(end_ms) AS unfinished,
       count(end_ms) - count(took) AS broken,
       min(took) AS min_ms, avg(took) AS mean_ms, max(took) AS max_ms,
       list(took ORDER BY took)[(count(took) * 50 + 99) // 100] AS p50_ms,
       list(took ORDER BY took)[(count(took) * 95 + 99) // 100] AS p95_ms
FROM executions
GROUP BY ALL
