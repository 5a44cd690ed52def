-- Each model file's query file name, and the loose keys of its stem and of that name.
WITH stems AS (
    SELECT path, lower(regexp_extract(path, '([^/]+)\.[^./]*$', 1)) AS stem,
           trim(regexp_replace(stem, '[^\pL\pN_]+', '_', 'g'), '_') AS slug
    FROM report_files
    WHERE NOT is_dir AND regexp_matches(lower(path), '[^/]\.(m|pq|json|tmdl|pbism)$')
),
keyed AS (
    SELECT *,
           [regexp_replace(name, '_\p{Nd}+[\t-\r\x1c-\x1f\x{85}\pZ]*$', '')
            FOR name IN [stem, slug]] AS unnumbered,
           [trim(regexp_replace(name, '[^a-z0-9]+', '_', 'g'), '_') FOR name IN unnumbered] AS keys
    FROM stems
)
SELECT path, slug || '.sql' AS query_file, keys[1] AS model_key, keys[2] AS query_key,
       keys[1] = keys[2] AND keys[1] <> '' AS keys_agree
FROM keyed
