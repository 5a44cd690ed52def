-- Each revision's first known ancestor, found by walking down from those ancestors.
WITH RECURSIVE revisions AS (
    SELECT DISTINCT revision_id, parent_id, query_path FROM query_revisions
),
descent AS (
    SELECT revision_id, revision_id AS origin_id, query_path AS origin_path, 0 AS depth,
           parent_id IS NULL AS complete
    FROM revisions
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT revision_id FROM revisions)
    UNION ALL
    SELECT child.revision_id, origin_id, origin_path, depth + 1, complete
    FROM descent JOIN revisions AS child ON child.parent_id = descent.revision_id
)
SELECT revision_id, origin_id, origin_path, depth, coalesce(complete, false) AS complete
FROM revisions LEFT JOIN descent USING (revision_id)
