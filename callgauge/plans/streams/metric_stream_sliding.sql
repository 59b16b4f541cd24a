SELECT metric, call_direction,
       time_bucket(INTERVAL 10 MINUTE, event_time) - to_minutes(back) AS window_start,
       window_start + INTERVAL 30 MINUTE AS window_end,
       min(value) AS min, avg(value) AS mean, max(value) AS max, count(*) AS total
FROM call_metrics, unnest([0, 10, 20]) AS slides(back)
WHERE window_end <= (SELECT max(event_time) - INTERVAL 30 MINUTE FROM call_metrics)
GROUP BY metric, call_direction, window_start
