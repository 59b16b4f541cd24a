WITH means AS (
    SELECT metric, country_code, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
           avg(value) AS mean
    FROM call_metrics
    WHERE event_time IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), levels AS (
    SELECT *, list_reduce(list(mean) OVER (PARTITION BY metric, country_code ORDER BY window_start),
                          lambda so_far, next: 0.3 * next + 0.7 * so_far) AS level
    FROM means
)
SELECT metric, country_code, window_start, mean,
       lag(level) OVER (PARTITION BY metric, country_code ORDER BY window_start) AS expected,
       level
FROM levels
