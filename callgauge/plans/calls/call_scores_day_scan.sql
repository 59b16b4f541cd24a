WITH dated AS (
    SELECT *, CASE WHEN start_ms BETWEEN -62135596800000 AND 253402300799999
                   THEN epoch_ms(start_ms)::DATE END AS started
    FROM call_scores
)
SELECT year(started)::INT AS year, month(started)::INT AS month, day(started)::INT AS day,
       country_code,
       count(*) AS row_count,
       count(DISTINCT call_id) AS calls,
       avg(score) FILTER (isfinite(score)) AS mean_score
FROM dated
WHERE started IN (DATE '2018-12-31', DATE '2019-01-02', DATE '2019-01-04')
GROUP BY ALL
