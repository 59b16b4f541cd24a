SELECT app_name, app_id, executor_id,
       count(*) AS tasks,
       count(metrics) AS measured_tasks,
       coalesce(sum(metrics.records_read), 0)::BIGINT AS records_read,
       coalesce(sum(metrics.bytes_read), 0)::BIGINT AS bytes_read,
       coalesce(sum(metrics.records_written), 0)::BIGINT AS records_written,
       coalesce(sum(metrics.bytes_written), 0)::BIGINT AS bytes_written,
       coalesce(sum(metrics.deserialize_ms), 0)::BIGINT AS deserialize_ms,
       coalesce(sum(metrics.deserialize_cpu_ns), 0)::BIGINT AS deserialize_cpu_ns,
       coalesce(sum(metrics.serialize_ms), 0)::BIGINT AS serialize_ms
FROM task_ends
GROUP BY ALL
