WITH flat AS (
    SELECT * EXCLUDE (quality, client),
           quality.jitter_ms AS quality_jitter_ms,
           quality.loss_pct AS quality_loss_pct,
           quality.rtt_ms AS quality_rtt_ms,
           quality.post_dial_ms AS quality_post_dial_ms,
           quality.packets.sent AS quality_packets_sent,
           quality.packets.lost AS quality_packets_lost,
           client.platform AS client_platform,
           client.sdk.name AS client_sdk_name,
           client.sdk.major AS client_sdk_major,
           client.sdk.released AS client_sdk_released,
           client.network.kind AS client_network_kind,
           client.network.relayed AS client_network_relayed
    FROM call_scores
), cells AS (
    FROM (SELECT to_json(COLUMNS(*))::VARCHAR FROM flat)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT name,
       count(*) AS row_count,
       count(DISTINCT if(cell = '-0.0', '0.0', cell)) AS distinct_values,
       count(*) FILTER (cell IS NULL OR cell = '""') AS missing
FROM cells
GROUP BY name
