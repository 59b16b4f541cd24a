WITH events AS MATERIALIZED (
    SELECT log_dir, line_no,
           CASE WHEN json_valid(line) THEN line::JSON END AS body,
           CASE WHEN json_type(body, '$.Event') = 'VARCHAR' THEN body ->> '$.Event' END AS event
    FROM event_log_lines
), applications AS (
    SELECT log_dir, body ->> 'App Name' AS app_name, body ->> 'App ID' AS app_id
    FROM events
    WHERE event = 'SparkListenerApplicationStart'
    QUALIFY row_number() OVER (PARTITION BY log_dir ORDER BY line_no) = 1
)
SELECT log_dir, regexp_extract(event, '[^.$]*$') AS event_kind, app_name, app_id,
       count(*) AS line_count, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM events LEFT JOIN applications USING (log_dir)
GROUP BY ALL
