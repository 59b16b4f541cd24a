WITH thresholds AS (
    SELECT metric, country_code,
           list(value ORDER BY value)[(count(*) * 99 + 99) // 100] AS threshold
    FROM call_metrics
    WHERE isfinite(value) AND arrived_at < TIMESTAMP '2019-01-02'
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT uuid, event_time, reading.metric, reading.country_code, value, threshold
FROM call_metrics AS reading
JOIN thresholds ON reading.metric IS NOT DISTINCT FROM thresholds.metric
               AND reading.country_code IS NOT DISTINCT FROM thresholds.country_code
WHERE isfinite(value) AND arrived_at >= TIMESTAMP '2019-01-02' AND value > threshold
