WITH parsed AS (
    SELECT *, list_transform(
        [event_time.min, event_time.avg, event_time.max, event_time.watermark],
        lambda text: CASE WHEN strftime(try_strptime(text, '%Y-%m-%dT%H:%M:%S.%gZ'),
                                        '%Y-%m-%dT%H:%M:%S.%gZ') = text
                          THEN try_strptime(text, '%Y-%m-%dT%H:%M:%S.%gZ') END) AS times
    FROM stream_progress
    WHERE event_time IS NOT NULL
)
SELECT query_id, run_id, batch_id, trigger_ms,
       times[1] AS event_min, times[2] AS event_avg, times[3] AS event_max,
       nullif(times[4], TIMESTAMP '1970-01-01') AS watermark,
       trigger_ms - epoch_ms(event_max) AS data_lag_ms,
       trigger_ms - epoch_ms(watermark) AS watermark_lag_ms
FROM parsed
