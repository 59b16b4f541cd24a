SELECT app_name, stream_name,
       count(*) AS batches,
       count(*) FILTER (duration_ms.total > 300000) AS overruns,
       sum(greatest(duration_ms.total - 300000, 0))::BIGINT AS overrun_ms,
       avg(duration_ms.total) AS mean_ms,
       max(duration_ms.total) AS max_ms,
       coalesce(sum(duration_ms.add_batch), 0)::BIGINT AS add_batch_ms,
       coalesce(sum(duration_ms.planning), 0)::BIGINT AS planning_ms,
       coalesce(sum(duration_ms.wal_commit), 0)::BIGINT AS wal_commit_ms
FROM stream_progress
WHERE duration_ms.total IS NOT NULL
GROUP BY ALL
