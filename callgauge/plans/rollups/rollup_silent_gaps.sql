WITH occupied AS (
    SELECT DISTINCT metric, country_code, time_bucket(INTERVAL 10 MINUTE, event_time) AS gap_end
    FROM call_metrics
    WHERE event_time IS NOT NULL
)
SELECT metric, country_code,
       lag(gap_end) OVER (PARTITION BY metric, country_code ORDER BY gap_end)
           + INTERVAL 10 MINUTE AS gap_start,
       gap_end,
       date_diff('minute', gap_start, gap_end) // 10 AS empty_windows
FROM occupied
QUALIFY empty_windows >= 6
