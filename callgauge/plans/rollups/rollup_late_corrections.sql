WITH horizons AS (
    SELECT arrived_at,
           max(max(event_time)) OVER (
               ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
    FROM call_metrics GROUP BY arrived_at
), marked AS (
    SELECT metric, country_code, value,
           time_bucket(INTERVAL 10 MINUTES, event_time) AS window_start,
           window_start + INTERVAL 10 MINUTES AS window_end,
           coalesce(window_end <= horizon - INTERVAL 30 MINUTES, false) AS late
    FROM call_metrics JOIN horizons USING (arrived_at)
    WHERE event_time IS NOT NULL
)
SELECT metric, country_code, window_start, count(*) FILTER (late) AS late_rows, count(*) AS total,
       avg(value) AS mean, avg(value) FILTER (NOT late) AS emitted_mean
FROM marked
GROUP BY ALL
HAVING late_rows > 0
