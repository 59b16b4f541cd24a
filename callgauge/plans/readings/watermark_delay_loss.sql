WITH horizons AS (
    SELECT arrived_at,
           max(max(event_time)) OVER (ORDER BY arrived_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
    FROM call_metrics
    GROUP BY arrived_at
)
SELECT metric, delay_minutes,
       count(*) AS row_count,
       count(*) FILTER (time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE
                        <= horizon - to_minutes(delay_minutes)) AS late_rows,
       100 * late_rows / row_count AS loss_pct
FROM call_metrics JOIN horizons USING (arrived_at),
     unnest([10, 30, 120, 360, 1440]) AS delays(delay_minutes)
WHERE event_time IS NOT NULL
GROUP BY metric, delay_minutes
