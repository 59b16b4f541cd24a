WITH lines AS MATERIALIZED (
    SELECT log_dir, line_no, CASE WHEN json_valid(line) THEN line::JSON END AS body
    FROM event_log_lines
), ends AS MATERIALIZED (
    SELECT log_dir, line_no, body -> 'Task Info' AS info, body -> 'Task End Reason' AS why,
           why ->> 'Reason' AS reason
    FROM lines
    WHERE (body ->> '$.Event') = 'SparkListenerTaskEnd'
)
SELECT log_dir, line_no, (info ->> 'Task ID')::BIGINT AS task_id,
       info ->> 'Executor ID' AS executor_id, reason,
       if(reason = 'ExceptionFailure', why ->> 'Class Name', NULL) AS error_class,
       CASE reason WHEN 'ExceptionFailure' THEN why ->> 'Full Stack Trace'
                   WHEN 'TaskKilled' THEN why ->> 'Kill Reason'
                   WHEN 'FetchFailed' THEN why ->> 'Message'
                   WHEN 'ExecutorLostFailure' THEN why ->> 'Loss Reason' END AS detail,
       if(reason = 'ExecutorLostFailure', why ->> 'Executor ID', NULL) AS lost_executor_id,
       if(reason = 'ExecutorLostFailure', why ->> 'Exit Caused By App', NULL)::BOOLEAN
           AS caused_by_app,
       if(reason = 'TaskCommitDenied', why ->> 'Job ID', NULL)::BIGINT AS job_id,
       if(reason = 'TaskCommitDenied', why ->> 'Attempt Number', NULL)::BIGINT AS attempt_number
FROM ends
WHERE reason IS DISTINCT FROM 'Success'
