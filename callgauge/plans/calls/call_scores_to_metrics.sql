WITH measures AS (
    SELECT *,
           unnest(['jitter_ms', 'loss_pct', 'rtt_ms', 'post_dial_ms']) AS metric,
           unnest([quality.jitter_ms, quality.loss_pct, quality.rtt_ms::DOUBLE,
                   quality.post_dial_ms::DOUBLE]) AS value
    FROM call_scores
    WHERE start_ms BETWEEN -62135596800000 AND 253402300799999
)
SELECT epoch_ms(start_ms) AS event_time, call_id::VARCHAR AS uuid, metric, value,
       country_code, call_direction
FROM measures
WHERE isfinite(value)
