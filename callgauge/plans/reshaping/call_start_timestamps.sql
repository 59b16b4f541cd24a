SELECT call_id, start_ms,
       CASE WHEN start_ms BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(start_ms) END AS started_at,
       CASE WHEN scored_ms BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(scored_ms) END AS scored_at
FROM call_scores
