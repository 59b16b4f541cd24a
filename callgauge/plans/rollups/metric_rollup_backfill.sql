SELECT metric, country_code,
       time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       min(value) AS min, avg(value) AS mean, max(value) AS max, count(*) AS total
FROM call_metrics
WHERE event_time IS NOT NULL
GROUP BY metric, country_code, window_start
