WITH hours AS (
    SELECT metric, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, avg(value) AS mean
    FROM call_metrics WHERE event_time IS NOT NULL AND isfinite(value) GROUP BY ALL
), levels AS (
    SELECT metric, hour_start, avg(mean) OVER day_before AS mean_before,
           avg(mean) OVER day_after AS mean_after
    FROM hours
    WINDOW day_before AS (PARTITION BY metric ORDER BY hour_start
                          RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING),
           day_after AS (PARTITION BY metric ORDER BY hour_start
                         RANGE BETWEEN CURRENT ROW AND INTERVAL 23 HOURS FOLLOWING)
    QUALIFY count(*) OVER day_before = 24 AND count(*) OVER day_after = 24
)
SELECT *, mean_after - mean_before AS shift
FROM levels
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY abs(shift) DESC, hour_start) = 1
