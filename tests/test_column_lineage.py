"""Tests for column lineage against hand-written expected results."""

import pytest

from sqlinlay.operators.columns import column_lineage
from sqlinlay.queries import insight
from tests.brute_force.corpus import group_by_key
from tests.brute_force.text import find_source_spans
from tests.support import assert_rows_equal, settings, shuffled_rows

# Expected lineage has the form "position output < source.column"; "?" marks an uncertain source.
CASES = {
    "SELECT a, T.b AS c, a + t.d total, 1, count(*) n FROM s.x t": (
        "1 a < s.x.a; 2 c < s.x.b; 3 total < s.x.a; 3 total < s.x.d; 4 None; 5 n"
    ),
    'SELECT DISTINCT "Id", x.b AS "The B" FROM s.x -- , c\nWHERE d = \'SELECT e\'': (
        '1 "Id" < s.x."Id"; 2 "The B" < s.x.b'
    ),
    "SELECT l.a, b FROM x l LEFT JOIN y AS r ON l.k = r.k, z": (
        "1 a < x.a; 2 b < x.b?; 2 b < y.b?; 2 b < z.b?"
    ),
    "SELECT CASE WHEN a IS NULL THEN b ELSE 0 END c, CAST(d AS date) e, f::int AS g FROM x": (
        "1 c < x.a; 1 c < x.b; 2 e < x.d; 3 g < x.f"
    ),
    "SELECT extract(year FROM a) y, sum(b) OVER (PARTITION BY c ORDER BY d) s FROM x": (
        "1 y < x.a; 2 s < x.b; 2 s < x.c; 2 s < x.d"
    ),
    "SELECT DATE '2026-01-01' d, {{p}} * a AS e FROM {{schema}}.x": "1 d; 2 e < {{schema}}.x.a",
    "WITH c AS (SELECT * FROM x), d AS (SELECT a * b AS p, e FROM c) SELECT t.p FROM d t": (
        "1 p < x.a; 1 p < x.b"
    ),
    "WITH x AS (SELECT a + 1 AS b, * FROM x) SELECT b, c FROM x": "1 b < x.a; 2 c < x.c",
    "SELECT * FROM (SELECT a, max(b) AS m FROM (SELECT * FROM x) i GROUP BY a) o": (
        "1 a < x.a; 2 m < x.b"
    ),
    "SELECT *, r.* FROM x JOIN y r USING (k)": "1 * < x.*; 1 * < y.*; 2 * < y.*",
    "SELECT a, 1 AS n FROM x UNION ALL SELECT b, c FROM y": "1 a < x.a; 1 a < y.b; 2 n < y.c",
    "SELECT (SELECT max(i.a) + o.b FROM y i) AS m FROM x o WHERE k IN (SELECT k FROM z)": (
        "1 m < x.b; 1 m < y.a"
    ),
    "WITH RECURSIVE r AS (SELECT a FROM x UNION ALL SELECT r.a + y.b FROM r, y) SELECT a FROM r": (
        "1 a < x.a; 1 a < y.b"
    ),
    "WITH c (p, q) AS (SELECT a, b FROM x) SELECT q FROM c": "1 q < x.b",
    "WITH c AS (SELECT a FROM x) (SELECT a FROM c) UNION (SELECT b FROM y)": "1 a < x.a; 1 a < y.b",
    "SELECT#(cr,lf)a -- b#(cr,lf)FROM x": "1 a < x.a",
    "SELECT current_user, a, localtimestamp AS t FROM x": "1 None; 2 a < x.a; 3 t",
    "SELECT a, (b FROM": "1 a; 2 None",
    "SELECT a::timestamp with time zone AS t, b FROM x;": "1 t < x.a; 2 b < x.b",
    "SELECT a::double precision, CAST(b AS time(3) with time zone) c FROM x": (
        "1 a < x.a; 2 c < x.b"
    ),
    "SELECT a AT TIME ZONE z AS t, b::numeric(9, 2)[] FROM x": "1 t < x.a; 1 t < x.z; 2 b < x.b",
    "SELECT DISTINCT ON (k, f(l)) a, b FROM x": "1 a < x.a; 2 b < x.b",
    "SELECT TOP 10 a, top FROM x": "1 a < x.a; 2 top < x.top",
    "SELECT arr[1] v, ARRAY[a, b] w FROM x": "1 v < x.arr; 2 w < x.a; 2 w < x.b",
    "SELECT a, y.b FROM (x JOIN y ON 1=1)": "1 a < x.a?; 1 a < y.a?; 2 b < y.b",
    "SELECT *, 1 n FROM (SELECT * FROM (SELECT a, b + 1 FROM x) i) o UNION SELECT c, d, e FROM y": (
        "1 a < x.a; 1 a < y.c; 2 None < x.b; 2 None < y.d; 3 n < y.e"
    ),
    "SELECT * FROM (SELECT a FROM x) i, y": "1 a < x.a; 2 * < y.*",
    "SELECT * FROM x UNION SELECT * FROM y": "1 * < x.*; 1 * < y.*",
    "SELECT a FROM (SELECT * FROM x, y) i": "1 a < x.a?; 1 a < y.a?",
    "SELECT y.b FROM /* both */ (x JOIN y ON 1=1)": "1 b < y.b",
    "SELECT z.c FROM x JOIN#(cr,lf)((y JOIN z ON 1=1)) ON 1=1": "1 c < z.c",
    "SELECT ( -- inner\n SeLeCt max(b) FROM y) m FROM x": "1 m < y.b",
    "SELECT max(valid_from) AS selected FROM x": "1 selected < x.valid_from",
}

UNSUPPORTED_QUERIES = [
    "SELECT *, a FROM x UNION SELECT b, c, d FROM y",
    "SELECT * FROM (SELECT k, a FROM x) i JOIN (SELECT k FROM y) j USING (k)",
    "SELECT [a b], c FROM x",
    "SELECT `a` FROM x",
    "SELECT a FROM x WITH (NOLOCK)",
    "SELECT a FROM x TABLESAMPLE BERNOULLI (1)",
    "SELECT x.a FROM x, unnest(x.b) u",
    "SELECT a FROM x PIVOT (sum(b) FOR c IN ('a'))",
    "SELECT * EXCEPT (a) FROM x",
    "SELECT a INTO t FROM x",
    "SELECT dateadd(day, 1, a) d FROM x",
    "SELECT last_value(a IGNORE NULLS) OVER w FROM x",
    "SELECT a b c FROM x",
    "SELECT a FROM x; SELECT b FROM y",
    "SELECT q.a FROM x",
]


@pytest.fixture(scope="module")
def traced(spark):
    rows = [("root", sql, sql) for sql in [*CASES, *UNSUPPORTED_QUERIES]]
    catalog_df = spark.createDataFrame(
        rows, "root string, fingerprint string, sql_text string"
    )
    return group_by_key(
        column_lineage(catalog_df).collect(), lambda row: row.fingerprint
    )


@pytest.mark.parametrize("sql", CASES)
def test_lineage_matches_expected(traced, sql):
    def format_lineage(row):
        source_suffix = (
            f" < {row.source}.{row.source_column}{'' if row.certain else '?'}"
        )
        return (
            f"{row.position} {row.output_column}{source_suffix if row.source else ''}"
        )

    assert "; ".join(sorted(map(format_lineage, traced[sql]))) == CASES[sql]


@pytest.mark.parametrize("sql", UNSUPPORTED_QUERIES)
def test_unsupported_syntax_is_marked_uncertain(traced, sql):
    assert traced[sql] and not any(row.certain for row in traced[sql])


def test_nested_query_does_not_reshuffle_columns_of_other_queries(spark):
    n_queries = 40
    column_names = [f"c{n}" for n in range(100)]
    sql_texts = [
        f"SELECT {', '.join(column_names)} FROM x LIMIT {n}" for n in range(n_queries)
    ]
    sql_texts += ["SELECT * FROM (SELECT * FROM (SELECT c0 FROM x) i) o"]
    rows = [("root", str(n), sql) for n, sql in enumerate(sql_texts)]
    catalog_df = spark.createDataFrame(
        rows, "root string, fingerprint string, sql_text string"
    )
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast), shuffled_rows(spark) as shuffle_counts:
        actual = (
            column_lineage(catalog_df).select("position", "source_column").collect()
        )
    assert_rows_equal(actual, [*enumerate(column_names, 1)] * n_queries + [(1, "c0")])
    assert 0 < sum(shuffle_counts) < 4 * n_queries * len(column_names)


def test_lineage_covers_all_queries_and_only_referenced_tables(
    spark, data_dir, expected
):
    rows = insight.column_lineage(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {row[:2] for row in expected.extract_catalog()}
    lineage_sources = {
        (row.root, row.fingerprint, row.source) for row in rows if row.source
    }
    assert lineage_sources <= {
        (query.root, query.fingerprint, source)
        for query in expected.stored.catalog
        for source, _, _ in find_source_spans(query.sql.replace("#(cr,lf)", "\r\n"))
    }
