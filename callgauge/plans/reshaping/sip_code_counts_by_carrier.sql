SELECT carrier,
       count(*) AS row_count,
       count(*) FILTER (list_contains(sip_codes, 200)) AS sip_codes_200,
       count(*) FILTER (list_contains(sip_codes, 408)) AS sip_codes_408,
       count(*) FILTER (list_contains(sip_codes, 486)) AS sip_codes_486,
       count(*) FILTER (list_contains(sip_codes, 503)) AS sip_codes_503
FROM call_scores
GROUP BY carrier
