WITH bad AS (
    SELECT country_code, event_time, value,
           event_time > lag(event_time) OVER (PARTITION BY country_code ORDER BY event_time)
                        + INTERVAL 10 MINUTE AS after_pause
    FROM call_metrics
    WHERE metric = 'packet_loss_pct' AND event_time IS NOT NULL AND isfinite(value) AND value > 3
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY country_code ORDER BY event_time) AS episode
    FROM bad
)
SELECT country_code, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS readings, avg(value) AS mean, max(value) AS max
FROM numbered
GROUP BY country_code, episode
HAVING last_time + INTERVAL 10 MINUTE <= (SELECT max(event_time) - INTERVAL 30 MINUTE FROM bad)
