WITH walked AS (
    SELECT app_name, app_id, time_ms - (time_ms % 3600000 + 3600000) % 3600000 AS hour_ms,
           if(kind = 'added', 1, -1) AS step,
           sum(if(kind = 'added', 1, -1)) OVER so_far AS live, count(*) OVER so_far AS place
    FROM executor_changes
    WHERE kind IN ('added', 'removed')
    WINDOW so_far AS (PARTITION BY app_name, app_id ORDER BY time_ms, kind ROWS UNBOUNDED PRECEDING)
)
SELECT app_name, app_id, epoch_ms(hour_ms) AS hour_start,
       count(*) FILTER (step = 1) AS additions, count(*) FILTER (step = -1) AS removals,
       min(if(place = 1, live, least(live, live - step)))::BIGINT AS min_live,
       max(if(place = 1, live, greatest(live, live - step)))::BIGINT AS max_live,
       max_by(live, place)::BIGINT AS final_live
FROM walked
GROUP BY app_name, app_id, hour_ms
