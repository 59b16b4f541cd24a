WITH cells AS (
    UNPIVOT (SELECT account_id::VARCHAR AS account_id, country_code, call_direction, carrier,
                    client.platform AS client_platform,
                    client.sdk.name AS client_sdk_name,
                    client.network.kind AS client_network_kind
             FROM call_scores)
    ON COLUMNS(*) INTO NAME name VALUE value
)
SELECT name,
       row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value)::INT AS place,
       value,
       count(*) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
FROM cells
WHERE value <> ''
GROUP BY name, value
QUALIFY place <= 10
