WITH means AS (
    SELECT metric, country_code, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
           avg(value) AS mean
    FROM call_metrics
    WHERE event_time IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT now.*,
       lag(now.window_start) OVER series AS previous_start,
       lag(now.mean) OVER series AS previous_mean,
       CASE WHEN abs(previous_mean) > 1e-9 THEN now.mean / previous_mean END AS ratio,
       before.mean AS day_before_mean
FROM means AS now
LEFT JOIN means AS before
       ON before.metric IS NOT DISTINCT FROM now.metric
      AND before.country_code IS NOT DISTINCT FROM now.country_code
      AND before.window_start = now.window_start - INTERVAL 24 HOUR
WINDOW series AS (PARTITION BY now.metric, now.country_code ORDER BY now.window_start)
