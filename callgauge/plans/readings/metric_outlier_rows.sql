WITH fences AS (
    SELECT metric, country_code,
           list(value ORDER BY value)[(count(*) + 3) // 4] AS p25,
           list(value ORDER BY value)[(3 * count(*) + 3) // 4] AS p75,
           p25 - 3 * (p75 - p25) AS low_fence,
           p75 + 3 * (p75 - p25) AS high_fence
    FROM call_metrics
    WHERE isfinite(value)
    GROUP BY metric, country_code
    HAVING count(*) >= 10
)
SELECT uuid, event_time, reading.metric, reading.country_code, value, low_fence, high_fence
FROM call_metrics AS reading
JOIN fences ON reading.metric IS NOT DISTINCT FROM fences.metric
           AND reading.country_code IS NOT DISTINCT FROM fences.country_code
WHERE isfinite(value) AND (value < low_fence OR value > high_fence)
