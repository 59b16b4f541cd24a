WITH windows AS (
    SELECT metric, country_code, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           avg(value) AS mean, count(*) AS total
    FROM call_metrics
    GROUP BY ALL
)
SELECT metric, country_code, sum(total)::BIGINT AS total, avg(mean) AS mean
FROM windows
WHERE window_start + INTERVAL 5 MINUTE
      <= (SELECT max(event_time) - INTERVAL 2 HOUR FROM call_metrics)
GROUP BY ALL
