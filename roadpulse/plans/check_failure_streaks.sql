-- Runs of consecutive failed attempts per check (failed first at equal times).
WITH o AS (
    SELECT *, row_number() OVER (PARTITION BY check_name ORDER BY checked_at, check_status = 'failed' DESC, check_status, details) AS pos
    FROM (SELECT DISTINCT * FROM check_log)
), f AS (
    SELECT *, pos - row_number() OVER (PARTITION BY check_name ORDER BY pos) AS island FROM o WHERE check_status = 'failed'
)
SELECT check_name, timezone('UTC', min(checked_at)) AS streak_start, timezone('UTC', max(checked_at)) AS streak_end,
       count(*) AS failures
FROM f GROUP BY check_name, island
