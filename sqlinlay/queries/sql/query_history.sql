-- Each successive text of each query file, with the period in which it was current.
WITH turns AS (
    SELECT *, if(is_delete, 'deleted', coalesce('text ' || sql_text, 'unreadable')) AS state
    FROM (SELECT DISTINCT * FROM query_revisions)
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY query_path ORDER BY committed_at, revision_id)
)
SELECT query_path,
       (count(*) FILTER (NOT is_delete) OVER in_order)::INTEGER AS version,
       revision_id, sql_text,
       committed_at AS valid_from,
       lead(committed_at) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY query_path ORDER BY committed_at, revision_id)
QUALIFY NOT is_delete
