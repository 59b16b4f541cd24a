SELECT app_id, execution_id,
       min(time_ms) FILTER (kind = 'start') AS start_ms,
       min(time_ms) FILTER (kind = 'end') AS end_ms,
       CASE WHEN end_ms IS NULL THEN 'unfinished'
            WHEN end_ms >= start_ms THEN 'finished'
            ELSE 'broken' END AS status,
       CASE WHEN end_ms >= start_ms THEN end_ms - start_ms END AS duration_ms
FROM sql_events
WHERE kind IN ('start', 'end')
GROUP BY app_id, execution_id
