-- Whether each query file lies directly in a queries folder that stands beside a model.
WITH steps AS (
    SELECT parts, generate_subscripts(parts, 1) AS depth
    FROM (SELECT string_split(path, '/') AS parts FROM report_files)
),
model_dirs AS (
    SELECT coalesce(array_to_string(parts[:depth - 1], '/'), '') AS folder
    FROM steps
    WHERE ends_with(parts[depth], '.SemanticModel') OR parts[depth:depth + 1] = ['Model', 'tables']
)
SELECT *, direct AND has_model AS syncable
FROM (
    SELECT query_path, report_dir,
           query_path = ltrim(report_dir || '/queries/', '/') || query_file AS direct,
           report_dir IN (SELECT folder FROM model_dirs) AS has_model
    FROM query_files
)
