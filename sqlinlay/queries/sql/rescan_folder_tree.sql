-- The drop folder after all uploads, and which of its files a scan since March still has to read.
WITH files AS (
    SELECT path, string_split(path, '/') AS parts, octet_length(content) AS n_bytes, uploaded_at
    FROM upload_files
    WHERE content IS NOT NULL
)
SELECT path, parts[1] AS report, false AS is_dir, n_bytes,
       uploaded_at >= TIMESTAMP '2026-03-01' AND (
           regexp_matches(parts[-1], '(?is).\.(m|pq|json|tmdl|pbism)\z')
           OR (ends_with(path, '.sql') AND list_contains(parts[:-2], 'queries'))
       ) AS opened
FROM files
UNION
SELECT array_to_string(parts[:depth], '/'), parts[1], true, 0, false
FROM (SELECT parts, unnest(range(1, len(parts))) AS depth FROM files)
