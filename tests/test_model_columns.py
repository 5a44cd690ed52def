"""Tests for SELECT list parsing and the model column audit, using hand-written expected results."""

from sqlinlay.operators.model_columns import audit_model_columns, parse_select_lists
from tests.made_up import model_text
from tests.support import assert_rows_equal, create_files_df, create_queries_df

# SQL text -> pipe-separated output column names ("*" for a wildcard), or None if it has no SELECT.
SELECT_LIST_CASES = {
    'SELECT DISTINCT a, T.B, c AS D, sum(e) f, s.t."G ""x""", 1, g + 1 FROM t': 'a|b|d|f|G "x"',
    "WITH c AS (SELECT hidden FROM t) select t.*, (SELECT i FROM u) AS j FROM c t": "*|j",
    "SELECT a FROM t UNION SELECT b FROM u": "a",
    "SELECT count(*), a * b, f(c), 'd' FROM t": "",
    "SELECT a IS DISTINCT FROM b AS c, array[d, e, g] f, h::int, -- i,\n j;": "c|f|h|j",
    "SELECT CASE WHEN a THEN b END, CASE WHEN a THEN b END c, {{p}}, {{p}} AS d": "c|d",
    "SELECT a b c, d + AS e, , f AS, t.g u.h, ok FROM t WHERE x = 'open": "ok",
    ") SELECT TOP 5 * WHERE (": "*",
    "SELECT count(*) AS rows, a AS offset, b, c AS FROM t": "rows|offset|b",
    "SELECT FROM t": "",
    "-- SELECT a\n'SELECT b' (SELECT c) selected": None,
    "": None,
}


def test_parse_select_lists_extracts_column_names(spark):
    sql_df = spark.createDataFrame(
        zip(SELECT_LIST_CASES, SELECT_LIST_CASES), "fingerprint string, sql_text string"
    )
    actual = {
        sql: {*names, *"*" * has_star}
        for sql, names, has_star in parse_select_lists(sql_df).collect()
    }
    assert actual == {
        sql: set(cols.split("|")) - {""}
        for sql, cols in SELECT_LIST_CASES.items()
        if cols is not None
    }


def test_audit_flags_columns_dropped_by_edit(spark):
    column_lines = [
        "\tsourceColumn: a\r",
        "sourceColumn:'B c'",
        ' sourceColumn: "a"',
        "sourceColumn: D",
    ]
    column_lines += ["sourceColumn: ''", "SourceColumn: x", "// sourceColumn: y"]
    model = model_text('SELECT a, b AS "B c", D FROM t') + "\n".join(column_lines)
    edits = {"drop": "SELECT a FROM t", "star": "SELECT * FROM t", "gone": "CALL p()"}
    edits["same"] = 'select a, b as "B c", d from t'
    audit_df = audit_model_columns(
        create_queries_df(
            spark, {f"R/queries/{name}.sql": sql for name, sql in edits.items()}
        ),
        create_files_df(spark, {f"R/Model/tables/{name}.m": model for name in edits}),
    )
    assert_rows_equal(
        audit_df.selectExpr(
            "substr(path, 16, 4)", "source_column", "old_state", "new_state", "lost"
        ),
        [
            ("drop", "a", "returned", "returned", False),
            ("drop", "B c", "returned", "absent", True),
            ("drop", "D", "absent", "absent", False),
            ("star", "a", "returned", "star", False),
            ("star", "B c", "returned", "star", False),
            ("star", "D", "absent", "star", False),
            ("gone", "a", "returned", "no_select", True),
            ("gone", "B c", "returned", "no_select", True),
            ("gone", "D", "absent", "no_select", False),
        ],
    )
