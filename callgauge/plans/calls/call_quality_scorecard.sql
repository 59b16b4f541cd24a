WITH calls AS (
    SELECT country_code, carrier, client.network.kind AS network_kind, account_id, complaint,
           CASE WHEN isfinite(score) THEN score END AS score
    FROM call_scores
)
SELECT coalesce(nullif(concat_ws(',', if(grouping(country_code) = 0, 'country_code', NULL),
                                      if(grouping(carrier) = 0, 'carrier', NULL),
                                      if(grouping(network_kind) = 0, 'network_kind', NULL)), ''),
                'all') AS level,
       country_code, carrier, network_kind,
       count(*) AS row_count, count(DISTINCT account_id) AS accounts, count(score) AS scored,
       avg(score) AS mean_score, quantile_disc(score, 0.25) AS p25,
       quantile_disc(score, 0.5) AS p50, quantile_disc(score, 0.75) AS p75,
       avg(complaint::INTEGER) AS complaint_share
FROM calls
GROUP BY CUBE (country_code, carrier, network_kind)
HAVING count(*) > 0
