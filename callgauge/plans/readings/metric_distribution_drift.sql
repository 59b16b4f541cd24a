WITH counts AS (
    SELECT metric, event_time::DATE + days_later AS event_day, value,
           count(*) FILTER (days_later = 0) AS own, count(*) FILTER (days_later = 1) AS previous
    FROM call_metrics, unnest([0, 1]) AS roles(days_later)
    WHERE event_time IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), walk AS (
    SELECT metric, event_day,
           (sum(own) OVER pair)::BIGINT AS samples,
           (sum(previous) OVER pair)::BIGINT AS previous_samples,
           sum(own) OVER (pair ORDER BY value) AS own_below,
           sum(previous) OVER (pair ORDER BY value) AS previous_below
    FROM counts
    WINDOW pair AS (PARTITION BY metric, event_day)
)
SELECT metric, event_day, samples, previous_samples,
       max(abs(own_below / samples - previous_below / previous_samples)) AS distance
FROM walk
WHERE samples > 0 AND previous_samples > 0
GROUP BY ALL
