WITH known AS (
    SELECT *,
           CASE WHEN isfinite(quality.jitter_ms) THEN quality.jitter_ms END AS jitter,
           CASE WHEN isfinite(quality.loss_pct) THEN quality.loss_pct END AS loss,
           CASE WHEN isfinite(quality.rtt_ms) THEN quality.rtt_ms::DOUBLE END AS rtt
    FROM call_scores
), medians AS (
    SELECT list(jitter ORDER BY jitter)[(count(jitter) + 1) // 2] AS median_jitter,
           list(loss ORDER BY loss)[(count(loss) + 1) // 2] AS median_loss,
           list(rtt ORDER BY rtt)[(count(rtt) + 1) // 2] AS median_rtt
    FROM known
)
SELECT call_id, scored_ms,
       ((start_ms % 86400000 + 86400000) % 86400000 // 3600000)::INT AS start_hour,
       coalesce(jitter, median_jitter, 0) AS quality_jitter_ms,
       coalesce(loss, median_loss, 0) AS quality_loss_pct,
       coalesce(rtt, median_rtt, 0) AS quality_rtt_ms,
       (jitter IS NULL)::INT + (loss IS NULL)::INT + (rtt IS NULL)::INT AS filled,
       if(list_contains(tags, 'choppy'), 1, 0) AS tags_choppy,
       if(list_contains(tags, 'echo'), 1, 0) AS tags_echo,
       if(list_contains(tags, 'silence'), 1, 0) AS tags_silence,
       if(list_contains(tags, 'dropped'), 1, 0) AS tags_dropped,
       score
FROM known, medians
