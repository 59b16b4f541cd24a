SELECT reason, error_class,
       regexp_replace(string_split(error_text, chr(10))[1], '[0-9]+', '#', 'g') AS signature,
       count(*) AS failures,
       count(DISTINCT app_id) AS apps,
       count(DISTINCT host) AS hosts,
       min(finish_ms) AS first_ms,
       max(finish_ms) AS last_ms
FROM task_ends
WHERE failed
GROUP BY ALL
