-- The span of each call's second argument, from a running count of brackets outside quotes.
WITH calls AS (
    SELECT path, text, number - 2 AS call_idx,
           array_to_string(parts[number:], 'Value.NativeQuery') AS tail
    FROM (
        SELECT *, generate_subscripts(parts, 1) AS number
        FROM (SELECT *, string_split(text, 'Value.NativeQuery') AS parts FROM report_files)
    )
    WHERE number > 1 AND NOT is_dir AND regexp_matches(lower(path), '[^/]\.(m|pq|json|tmdl|pbism)$')
),
characters AS (
    SELECT path, call_idx, unnest(chars) AS char, skipped + generate_subscripts(chars, 1) AS place
    FROM (
        SELECT *, string_split(regexp_extract(tail, '(?s)\(.*'), '') AS chars,
               length(text) - len(chars) AS skipped
        FROM calls
    )
),
unquoted AS (
    SELECT * FROM characters
    QUALIFY count(*) FILTER (char = '"') OVER (PARTITION BY path, call_idx ORDER BY place) % 2 = 0
),
nested AS (
    SELECT *, sum((char IN ('(', '[', '{'))::INTEGER - (char IN (')', ']', '}'))::INTEGER)
        OVER (PARTITION BY path, call_idx ORDER BY place) AS depth
    FROM unquoted
),
stops AS (
    SELECT path, call_idx, string_agg(char, '' ORDER BY place)[:2] AS shape,
           list(place ORDER BY place) AS places
    FROM nested
    WHERE depth = 0 OR (depth = 1 AND char = ',')
    GROUP BY path, call_idx
)
SELECT path, call_idx::INTEGER AS call_idx,
       CASE WHEN shape IN (',,', ',)') THEN 'found'
            WHEN shape[1] = ')' THEN 'no_argument'
            ELSE 'malformed'
       END AS status,
       if(status = 'found', places[1] + 1, NULL)::INTEGER AS arg_pos,
       if(status = 'found', places[2] - places[1] - 1, NULL)::INTEGER AS arg_len
FROM calls LEFT JOIN stops USING (path, call_idx)
