SELECT metric, country_code,
       time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       min(value) AS min, avg(value) AS mean, max(value) AS max,
       count(*) AS total, count(value) AS valued,
       count(DISTINCT arrived_at::DATE) AS deliveries, max(arrived_at::DATE) AS last_delivery
FROM call_metrics
WHERE event_time IS NOT NULL
GROUP BY ALL
