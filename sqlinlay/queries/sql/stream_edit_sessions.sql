-- Each author's commits to a report, cut wherever more than 30 minutes pass.
WITH commits AS (
    SELECT *, committed_at > lag(committed_at) OVER (
        PARTITION BY author_id, report ORDER BY committed_at
    ) + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM query_revisions WHERE author_id IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY author_id, report ORDER BY committed_at
    ) AS n_pauses
    FROM commits
)
SELECT author_id, report, min(committed_at) AS first_at, max(committed_at) AS last_at,
       count(*) AS n_revisions, count(DISTINCT query_path) AS n_files
FROM numbered
GROUP BY author_id, report, n_pauses
