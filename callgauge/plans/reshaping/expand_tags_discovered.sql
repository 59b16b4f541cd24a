-- Tags that differ only in case are numbered in text order.
WITH tagged AS (
    SELECT tag, count(*) AS ones,
           row_number() OVER (PARTITION BY lower(tag) ORDER BY tag) AS variant
    FROM (SELECT unnest(list_distinct(tags)) AS tag FROM user_profiles)
    GROUP BY tag
)
SELECT tag,
       'tags_' || tag || if(variant > 1, '_' || variant, '') AS column_name,
       ones,
       (SELECT count(*) FROM user_profiles) - ones AS zeros
FROM tagged
