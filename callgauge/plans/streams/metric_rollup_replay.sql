WITH watermarks AS (
    SELECT arrived_at::DATE AS delivery_day,
           max(max(event_time)) OVER (ORDER BY delivery_day
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 30 MINUTE AS closed_until
    FROM call_metrics
    GROUP BY delivery_day
)
SELECT metric, country_code,
       time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       min(value) AS min, avg(value) AS mean, max(value) AS max, count(*) AS total
FROM call_metrics JOIN watermarks ON arrived_at::DATE = delivery_day
WHERE (closed_until IS NULL OR window_end > closed_until)
  AND window_end <= (SELECT max(event_time) - INTERVAL 30 MINUTE FROM call_metrics)
GROUP BY metric, country_code, window_start
