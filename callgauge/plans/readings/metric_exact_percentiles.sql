WITH ordered AS (
    SELECT metric, list(value ORDER BY value) AS sorted, count(*) AS samples
    FROM call_metrics
    WHERE NOT isnan(value)
    GROUP BY metric
)
SELECT metric, 'p' || k AS percentile, sorted[(samples * k + 99) // 100] AS value, samples
FROM ordered, unnest([1, 25, 50, 75, 90, 95, 99]) AS wanted(k)
