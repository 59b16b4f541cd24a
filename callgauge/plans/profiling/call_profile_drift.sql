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
), daily AS (
    SELECT scored_day, name, count(*) AS row_count,
           count(*) FILTER (cell IS NULL OR cell = '') AS missing
    FROM (SELECT epoch_ms(scored_ms)::DATE AS scored_day, COLUMNS(*)::VARCHAR FROM flat)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE scored_day)))
    GROUP BY ALL
)
SELECT today.*,
       today.missing / today.row_count AS missing_share,
       before.missing / before.row_count AS previous_share,
       coalesce(10 * abs(today.missing * before.row_count - before.missing * today.row_count)
                > today.row_count * before.row_count, false) AS drifted
FROM daily AS today
LEFT JOIN daily AS before ON before.name = today.name AND before.scored_day = today.scored_day - 1
