SELECT arrived_at::DATE AS delivery_day,
       CASE WHEN event_time IS NULL THEN 'no_event_time'
            WHEN coalesce(uuid, '') = '' THEN 'no_uuid'
            WHEN coalesce(metric, '') = '' THEN 'no_metric'
            WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value'
            WHEN coalesce(country_code, '') = '' THEN 'no_country'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count
FROM call_metrics
GROUP BY ALL
