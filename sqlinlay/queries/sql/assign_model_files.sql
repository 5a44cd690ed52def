-- Each model file with the outermost model folder above it.
WITH entries AS (
    SELECT array_to_string(parts[:depth], '/') AS entry,
           bool_or(is_dir OR depth < len(parts)) AS is_folder
    FROM (
        SELECT is_dir, parts, generate_subscripts(parts, 1) AS depth
        FROM (SELECT is_dir, string_split(path, '/') AS parts FROM report_files)
    )
    GROUP BY entry
),
folders AS (
    SELECT entry AS root,
           CASE WHEN ends_with(entry, '.SemanticModel') THEN 'named'
                WHEN entry || '/Model/tables' IN (SELECT entry FROM entries) THEN 'tables'
                WHEN entry || '/SemanticModel' IN (SELECT entry FROM entries) THEN 'plain'
           END AS layout,
           regexp_replace(entry, '/?[^/]*\.SemanticModel$', '') AS report_dir
    FROM entries
    WHERE is_folder
),
roots AS (SELECT *, split_part(root, '/', 1) AS report FROM folders WHERE layout IS NOT NULL)
SELECT path, files.report, min(root) AS root, min_by(report_dir, root) AS report_dir
FROM report_files AS files
LEFT JOIN roots ON roots.report = files.report AND starts_with(path, root || '/')
WHERE NOT is_dir AND regexp_matches(lower(path), '[^/]\.(m|pq|json|tmdl|pbism)$')
GROUP BY path, files.report
