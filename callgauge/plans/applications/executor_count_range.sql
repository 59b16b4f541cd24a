WITH walk AS (
    SELECT app_name, app_id, kind,
           sum(if(kind = 'added', 1, -1)) OVER (PARTITION BY app_name, app_id ORDER BY time_ms, kind
                                                ROWS UNBOUNDED PRECEDING)::BIGINT AS live
    FROM executor_changes
    WHERE kind IN ('added', 'removed')
)
SELECT app_name, app_id,
       count(*) FILTER (kind = 'added') AS additions,
       count(*) FILTER (kind = 'removed') AS removals,
       min(live) AS min_live, max(live) AS max_live, additions - removals AS final_live
FROM walk
GROUP BY app_name, app_id
