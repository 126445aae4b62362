-- Attempts, failures and latest outcome per check (identical log rows once).
SELECT check_name, count(*) AS attempts, count(*) FILTER (WHERE check_status = 'failed') AS failures,
       arg_max(check_status, (checked_at, check_status = 'failed', check_status)) AS last_status,
       timezone('UTC', max(checked_at)) AS last_checked_at
FROM (SELECT DISTINCT * FROM check_log) GROUP BY check_name
