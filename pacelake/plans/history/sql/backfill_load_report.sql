WITH tasks AS (SELECT season, (task_no + 5) // 6 AS batch_no, status = 'ready' AS ready FROM {{session_backfill_plan}})
SELECT 'batch' AS scope, season, batch_no, count(*) AS attempts, count(*) FILTER (ready) AS successes
FROM tasks GROUP BY season, batch_no
UNION ALL
SELECT 'season', season, NULL, count(*), count(*) FILTER (ready) FROM tasks GROUP BY season
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(*) FILTER (ready) FROM tasks
