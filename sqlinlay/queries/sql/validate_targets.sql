-- Each deployment request's status, and the request that is in force for its deployment.
WITH screened AS (
    SELECT DISTINCT *,
           CASE WHEN len([v FOR v IN [report, env, url, db_name]
                          IF regexp_matches(v, '[^\t-\r\x1c-\x1f\x{85}\pZ]')]) < 4
                THEN 'incomplete'
                WHEN report NOT IN (SELECT report FROM report_files) THEN 'unknown_report'
                WHEN report NOT IN (
                    SELECT report FROM report_files
                    WHERE NOT is_dir
                      AND ends_with(path, '.SemanticModel/definition/expressions.tmdl')
                ) THEN 'no_parameter_file'
           END AS reason
    FROM deploy_targets
),
ranked AS (
    SELECT *, first_value(target_id) OVER (
        PARTITION BY reason, report, env, db_name
        ORDER BY requested_at DESC NULLS LAST, target_id DESC
    ) AS latest
    FROM screened
)
SELECT target_id,
       coalesce(reason, if(target_id = latest, 'active', 'superseded')) AS status,
       if(reason IS NULL, latest, NULL) AS active_id
FROM ranked
