SELECT call_id, scored_ms, score, start_ms
FROM call_scores
QUALIFY row_number() OVER (
    PARTITION BY call_id ORDER BY scored_ms DESC, score DESC NULLS LAST, start_ms DESC NULLS LAST
) = 1
