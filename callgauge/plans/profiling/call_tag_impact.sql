WITH scored AS (
    SELECT coalesce(tags, []) AS tags, score FROM call_scores WHERE isfinite(score)
)
SELECT tag,
       count(*) FILTER (list_contains(tags, tag)) AS rows_with,
       count(*) FILTER (NOT list_contains(tags, tag)) AS rows_without,
       avg(score) FILTER (list_contains(tags, tag)) AS mean_with,
       avg(score) FILTER (NOT list_contains(tags, tag)) AS mean_without
FROM scored, (SELECT DISTINCT unnest(tags) AS tag FROM scored)
WHERE tag IS NOT NULL
GROUP BY tag
