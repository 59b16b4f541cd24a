WITH horizons AS (
    SELECT arrived_at,
           max(max(event_time)) OVER (ORDER BY arrived_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
    FROM call_metrics
    GROUP BY arrived_at
)
SELECT uuid, event_time, metric, country_code, value, arrived_at,
       time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
       horizon - INTERVAL 30 MINUTE AS watermark
FROM call_metrics JOIN horizons USING (arrived_at)
WHERE window_end <= watermark
