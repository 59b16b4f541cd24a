WITH entries AS (
    SELECT DISTINCT query_id, run_id, batch_id, source_index, source.*
    FROM (SELECT *, (generate_subscripts(sources, 1) - 1)::INT AS source_index,
                 unnest(sources) AS source
          FROM stream_progress)
    WHERE source IS NOT NULL
)
SELECT *,
       CASE WHEN start_offset IS NOT NULL THEN EXISTS (
           FROM entries AS earlier
           WHERE earlier.query_id = entry.query_id AND earlier.source_index = entry.source_index
             AND earlier.batch_id < entry.batch_id AND earlier.end_offset = entry.start_offset
       ) END AS continues
FROM entries AS entry
