WITH rates AS (
    SELECT app_name, stream_name,
           unnest(['input', 'processed']) AS rate_kind,
           unnest([input_rate, processed_rate]) AS rate
    FROM stream_progress
), whole AS (
    SELECT *, CASE WHEN rate IS NULL OR NOT isfinite(rate) THEN 0
                   WHEN rate >= 2 ** 63 THEN 9223372036854775807
                   WHEN rate <= -(2 ** 63) THEN -9223372036854775808
                   ELSE round_even(rate, 0)::BIGINT END::BIGINT AS per_second
    FROM rates
)
SELECT app_name, stream_name, rate_kind,
       count(*) AS samples,
       count(*) FILTER (per_second = 0) AS zero_samples,
       min(per_second) AS min, avg(per_second) AS mean, max(per_second) AS max,
       list(per_second ORDER BY per_second)[(count(*) * 50 + 99) // 100] AS p50,
       list(per_second ORDER BY per_second)[(count(*) * 95 + 99) // 100] AS p95
FROM whole
GROUP BY ALL
