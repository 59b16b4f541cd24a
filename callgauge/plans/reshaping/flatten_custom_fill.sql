SELECT call_id, scored_ms,
       coalesce(client.platform, 'unknown') AS client_platform,
       coalesce(client.sdk.name, 'unknown') AS client_sdk_name,
       coalesce(client.sdk.major, -1)::SMALLINT AS client_sdk_major,
       client.sdk.released AS client_sdk_released,
       coalesce(client.network.kind, 'unknown') AS client_network_kind,
       client.network.relayed AS client_network_relayed
FROM call_scores
