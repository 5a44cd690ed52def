-- The query files as they stood at the default restore point.
WITH last_revisions AS (
    SELECT *
    FROM query_revisions
    WHERE committed_at <= TIMESTAMP '2026-02-15'
    QUALIFY row_number() OVER (
        PARTITION BY query_path ORDER BY committed_at DESC, revision_id DESC
    ) = 1
)
SELECT query_path, sql_text, revision_id FROM last_revisions WHERE NOT is_delete
UNION ALL
SELECT query_path, sql_text, NULL FROM query_files ANTI JOIN last_revisions USING (query_path)
