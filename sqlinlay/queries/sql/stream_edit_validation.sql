-- Each saved revision with the first decided run in the day after it.
SELECT revision_id, edit.query_path, run_id, coalesce(outcome, 'unchecked') AS verdict
FROM query_revisions AS edit
LEFT JOIN (SELECT * FROM refresh_runs WHERE outcome IN ('ok', 'failed')) AS run
    ON run.query_path = edit.query_path
    AND started_at BETWEEN committed_at AND committed_at + INTERVAL 24 HOUR
WHERE NOT is_delete
QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY started_at, run_id) = 1
