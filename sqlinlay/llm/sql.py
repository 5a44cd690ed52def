"""Reference implementations of selected corpus queries in DuckDB SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS content, generate_subscripts(parts, 1) - 1 AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, line,
           content || chr(10) || lead(content) OVER own
                   || chr(10) || lead(content, 2) OVER own AS run
    FROM lines
    WINDOW own AS (PARTITION BY doc_id ORDER BY line)
), later AS (
    SELECT doc_id, line FROM windows
    WHERE regexp_matches(run, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, line) > 1
), removed AS (
    SELECT DISTINCT doc_id, line + unnest([0, 1, 2]) AS line FROM later
), cuts AS (
    SELECT doc_id, min(line) AS first_line, count(*) AS n
    FROM (
        SELECT *, line - row_number() OVER (PARTITION BY doc_id ORDER BY line) AS cut FROM removed
    )
    GROUP BY doc_id, cut
)
SELECT doc_id,
       CASE WHEN text IS NOT NULL THEN coalesce(kept_text, '') END AS text,
       coalesce(n_removed, 0)::BIGINT AS n_removed_lines,
       coalesce(ranges, '') AS removed_lines
FROM documents
LEFT JOIN (
    SELECT doc_id, string_agg(content, chr(10) ORDER BY line) AS kept_text
    FROM lines ANTI JOIN removed USING (doc_id, line)
    GROUP BY doc_id
) kept USING (doc_id)
LEFT JOIN (
    SELECT doc_id, sum(n) AS n_removed,
           string_agg(first_line || ':' || (first_line + n), ',' ORDER BY first_line) AS ranges
    FROM cuts
    GROUP BY doc_id
) listed USING (doc_id)
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), chains(filter_order) AS (
    SELECT letter FROM letters
    UNION ALL
    SELECT filter_order || letter FROM chains JOIN letters ON NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, instr(filter_order, letter)::INTEGER AS step, letter
    FROM chains, letters
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(
               if(len(words) < 50, 'A', ''),
               if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
           ) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), fates AS (
    SELECT *, coalesce(min(step) FILTER (contains(fails, letter)) OVER chain, 6) AS removed_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
    WINDOW chain AS (PARTITION BY part, fails, good, toxic, filter_order)
), counted AS (
    SELECT part, filter_order, step, letter,
           sum(if(removed_at > step, n, 0))::BIGINT AS kept,
           sum(if(removed_at = step, n, 0))::BIGINT AS removed,
           sum(if(removed_at < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
           sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(removed_at = step AND good, n, 0))::BIGINT AS good_lost,
           sum(if(removed_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter),
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM counted
"""
