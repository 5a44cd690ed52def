-- Each failed run with the revision in force and the last success before it.
WITH failures AS (
    SELECT run_id, query_path,
           (SELECT max({'time': committed_at, 'id': revision_id})
            FROM query_revisions AS edit
            WHERE edit.query_path = run.query_path AND committed_at <= run.started_at) AS edit,
           (SELECT max({'time': ok.started_at, 'id': ok.run_id})
            FROM refresh_runs AS ok
            WHERE ok.outcome = 'ok' AND ok.query_path = run.query_path AND ok.env = run.env
              AND ok.started_at < run.started_at) AS success
    FROM (SELECT DISTINCT * FROM refresh_runs WHERE outcome = 'failed') AS run
)
SELECT run_id, query_path, edit.id AS revision_id, success.id AS last_ok_run_id,
       coalesce(edit.time > success.time, false) AS suspect
FROM failures
