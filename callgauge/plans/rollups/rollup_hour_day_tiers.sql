WITH tiered AS (
    SELECT tier, metric, country_code, value,
           date_trunc(tier, event_time) AS period_start,
           time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
           avg(value) OVER same_window AS window_mean,
           row_number() OVER same_window = 1 AS speaks_for_window
    FROM call_metrics, unnest(['hour', 'day']) AS tiers(tier)
    WHERE event_time IS NOT NULL
    WINDOW same_window AS (PARTITION BY tier, metric, country_code, window_start)
)
SELECT tier, metric, country_code, period_start,
       count(DISTINCT window_start) AS windows, count(*) AS total,
       min(value) AS min, avg(value) AS mean, max(value) AS max,
       avg(window_mean) FILTER (speaks_for_window) AS mean_of_means
FROM tiered
GROUP BY ALL
