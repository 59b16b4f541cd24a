SELECT call_id, scored_ms,
       coalesce(quality.jitter_ms, 0) AS quality_jitter_ms,
       coalesce(quality.loss_pct, 0) AS quality_loss_pct,
       coalesce(quality.rtt_ms, 0) AS quality_rtt_ms,
       coalesce(quality.post_dial_ms, 0) AS quality_post_dial_ms,
       coalesce(quality.packets.sent, 0) AS quality_packets_sent,
       coalesce(quality.packets.lost, 0) AS quality_packets_lost,
       coalesce(client.platform, '') AS client_platform,
       coalesce(client.sdk.name, '') AS client_sdk_name,
       coalesce(client.sdk.major, 0)::SMALLINT AS client_sdk_major,
       client.sdk.released AS client_sdk_released,
       coalesce(client.network.kind, '') AS client_network_kind,
       coalesce(client.network.relayed, false) AS client_network_relayed
FROM call_scores
