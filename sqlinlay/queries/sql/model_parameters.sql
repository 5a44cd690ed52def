-- Each declared parameter, with the text of its first declaration.
WITH lines AS (
    SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (
        SELECT path, string_split(text, chr(10)) AS lines
        FROM report_files
        WHERE NOT is_dir AND ends_with(path, '.SemanticModel/definition/expressions.tmdl')
    )
),
declarations AS (
    SELECT path, number,
           regexp_extract(line, '^[ \t]*expression[ \t]+(\w+)[ \t]*=', 1) AS name,
           regexp_extract(line, '^[^=]*=[ \t]*("(?:[^"]|"")*")(?:[^"]|$)', 1) AS literal
    FROM lines
)
SELECT path, name,
       regexp_replace(path, '/definition/expressions\.tmdl$', '') AS root,
       replace(nullif(min_by(literal, number), '')[2:-2], '""', '"') AS value,
       count(*) AS n_declared
FROM declarations
WHERE name <> ''
GROUP BY path, name
