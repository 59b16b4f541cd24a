WITH measures AS (
    SELECT ['duration_s', 'quality_jitter_ms', 'quality_loss_pct', 'quality_post_dial_ms',
            'quality_rtt_ms', 'score'] AS names,
           [duration_s::DOUBLE, quality.jitter_ms, quality.loss_pct, quality.post_dial_ms::DOUBLE,
            quality.rtt_ms::DOUBLE, score] AS numbers
    FROM call_scores
), pairs AS (
    SELECT names[i] AS name_a, names[j] AS name_b, numbers[i] AS a, numbers[j] AS b,
           isfinite(a) AND isfinite(b) AS usable
    FROM measures, range(1, 7) AS firsts(i), range(1, 7) AS seconds(j)
    WHERE i < j
)
SELECT name_a, name_b,
       count(*) FILTER (usable) AS samples,
       CASE WHEN count(DISTINCT a) FILTER (usable) > 1 AND count(DISTINCT b) FILTER (usable) > 1
            THEN corr(a, b) FILTER (usable) END AS correlation
FROM pairs
GROUP BY ALL
