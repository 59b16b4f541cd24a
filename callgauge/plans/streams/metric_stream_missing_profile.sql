WITH daily AS (
    SELECT delivery_day, name, count(*) AS row_count,
           count(*) FILTER (cell IS NULL OR cell = '') AS missing
    FROM (SELECT arrived_at::DATE AS delivery_day, COLUMNS(* EXCLUDE arrived_at)::VARCHAR
          FROM call_metrics)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE delivery_day)))
    GROUP BY ALL
)
SELECT *,
       sum(row_count) OVER so_far::BIGINT AS rows_so_far,
       sum(missing) OVER so_far::BIGINT AS missing_so_far
FROM daily
WINDOW so_far AS (PARTITION BY name ORDER BY delivery_day)
