WITH means AS (
    SELECT metric, country_code, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
           avg(value) AS mean
    FROM call_metrics
    WHERE event_time IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT *,
       count(*) OVER recent AS baseline_windows,
       avg(mean) OVER recent AS baseline_mean,
       stddev_samp(mean) OVER recent AS baseline_stddev,
       (mean - baseline_mean) / baseline_stddev AS z
FROM means
WINDOW recent AS (PARTITION BY metric, country_code ORDER BY window_start
                  ROWS BETWEEN 36 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_windows >= 6 AND baseline_stddev > 1e-6 AND abs(z) > 3
