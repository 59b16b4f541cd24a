WITH RECURSIVE passes AS (
    SELECT metric, country_code, count(*) AS samples, list(value) AS remaining, 0 AS rounds
    FROM call_metrics
    WHERE isfinite(value)
    GROUP BY metric, country_code
    UNION ALL
    SELECT metric, country_code, samples,
           list_filter(before, lambda x: abs(x - centre) <= reach) AS remaining, rounds + 1
    FROM (SELECT metric, country_code, samples, rounds, remaining AS before,
                 list_avg(remaining) AS centre,
                 3 * coalesce(list_stddev_samp(remaining), 0) + 1e-9 AS reach
          FROM passes)
    WHERE rounds < 5 AND len(remaining) < len(before)
)
SELECT metric, country_code, samples, len(remaining) AS kept, rounds,
       list_avg(remaining) AS mean, list_stddev_samp(remaining) AS stddev
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY metric, country_code)
