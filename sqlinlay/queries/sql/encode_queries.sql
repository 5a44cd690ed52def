-- Each query as a model string, line by line, in the inline and the fenced style.
WITH blank AS (SELECT '[\t-\r\x1c-\x1f\x{85}\pZ]*' AS spaces),
bodies AS (
    SELECT query_path, spaces,
           regexp_replace(
               replace(sql_text, '"', '""'),
               '\{\{' || spaces || '([A-Za-z_][\pL\pN_]*)' || spaces || '\}\}',
               '" & \1 & "',
               'g'
           ) AS body,
           regexp_replace(regexp_replace(body, '\r\n?', chr(10), 'g'), '\n$', '') AS joined,
           if(body = '', [], string_split(joined, chr(10))) AS lines
    FROM (SELECT *, (SELECT spaces FROM blank) AS spaces FROM query_files)
)
SELECT query_path,
       '"#(lf)'
           || array_to_string([regexp_replace(line, spaces || '$', '') FOR line IN lines], '#(lf)')
           || '#(lf)"' AS inline_expr,
       e'"\n'
           || array_to_string([e'\t\t\t\t' || line FOR line IN lines], chr(10))
           || e'\n\t\t\t\t"' AS fenced_expr
FROM bodies
