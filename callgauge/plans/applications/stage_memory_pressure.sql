SELECT app_id, stage_id, stage_attempt,
       count(*) AS tasks,
       count(*) FILTER (metrics.disk_spilled > 0 OR metrics.memory_spilled > 0) AS spilling_tasks,
       coalesce(sum(metrics.disk_spilled), 0)::BIGINT AS disk_spilled,
       coalesce(sum(metrics.memory_spilled), 0)::BIGINT AS memory_spilled,
       max(metrics.peak_memory) AS peak_memory,
       100 * coalesce(sum(metrics.gc_ms), 0)::DOUBLE / nullif(sum(metrics.run_ms), 0) AS gc_pct
FROM task_ends
WHERE metrics IS NOT NULL
GROUP BY ALL
