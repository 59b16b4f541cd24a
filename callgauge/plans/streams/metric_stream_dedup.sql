SELECT uuid, event_time, metric, value, country_code, call_direction, min(arrived_at) AS arrived_at
FROM call_metrics
GROUP BY ALL
