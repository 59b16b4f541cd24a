WITH hosts AS (
    SELECT host, count(*) AS tasks, count(*) FILTER (failed) AS failures
    FROM task_ends WHERE host IS NOT NULL GROUP BY host
), shares AS (
    SELECT *, failures / tasks AS failure_share,
           nullif(sum(tasks) OVER () - tasks, 0) AS other_tasks,
           sum(failures) OVER () - failures AS other_failures,
           sum(failures) OVER () / sum(tasks) OVER () AS pooled
    FROM hosts
), tested AS (
    SELECT host, tasks, failures, failure_share, other_failures / other_tasks AS others_share,
           (failure_share - others_share)
               / nullif(sqrt(pooled * (1 - pooled) * (1 / tasks + 1 / other_tasks)), 0) AS z
    FROM shares
)
SELECT *, coalesce(failure_share > 2 * others_share AND z >= 4, false) AS suspect FROM tested
