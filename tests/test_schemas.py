"""Tests for validating queries against the table listings of synthetic tenant databases."""

import pytest

from sqlinlay.operators import schemas
from sqlinlay.operators.catalog import extract_catalog
from sqlinlay.operators.schemas import check_tenant_schemas
from sqlinlay.sources.tables import SCHEMAS
from tests.made_up import model_text
from tests.support import assert_rows_equal, create_files_df, settings, shuffled_rows

MODEL_DIR = "R/R.SemanticModel/definition"

# Query name -> (SQL, expected status, tables or columns missing from the listed database).
QUERY_CASES = {
    "whole": ('SELECT A, "B" FROM {{schema}}.T', "present", ""),
    "column": ("SELECT a, b, t.c FROM s.t", "missing_column", "s.t.b, s.t.c"),
    "table": ('SELECT t.gone FROM s.t JOIN s."U" ON 1 = 1', "missing_table", "s.U"),
    "shared": ("SELECT * FROM s.u JOIN v USING (k)", "missing_column", "s.u.k"),
    "bare": ("SELECT * FROM s.t JOIN v USING (a)", "unchecked", ""),
}


def test_reports_missing_databases_tables_and_columns(spark):
    models = {
        f"{MODEL_DIR}/{name}.tmdl": model_text(case[0])
        for name, case in QUERY_CASES.items()
    }
    files_df = create_files_df(
        spark, models | {f"{MODEL_DIR}/expressions.tmdl": 'expression schema = "s"'}
    )
    requests = [
        (1, "R", "DEV", "url", "one", None),
        (2, "R", "UAT", "url", "one", None),
    ]
    tables = [("t", ["a", None]), ("t", ["a", "B"]), ("u", None)]
    listings = [(i, "DEV", "one", "s", *table) for i, table in enumerate(tables)]
    result_df = check_tenant_schemas(
        spark.createDataFrame(requests, SCHEMAS["deploy_targets"]),
        extract_catalog(files_df),
        files_df,
        spark.createDataFrame(listings * 2, SCHEMAS["tenant_tables"]),
    )
    expected_rows = [
        (1, f"{name}.sql", *case[1:]) for name, case in QUERY_CASES.items()
    ]
    expected_rows += [(2, f"{name}.sql", "no_database", "") for name in QUERY_CASES]
    assert_rows_equal(
        result_df.select("target_id", "query_file", "status", "missing"), expected_rows
    )


def test_extracts_columns_only_for_reports_with_a_listed_database(spark, monkeypatch):
    models = {
        f"{report}/Model/tables/q.m": model_text(f"SELECT {report} FROM s.t")
        for report in "ABC"
    }
    files_df = create_files_df(spark, models)
    parsed_sql = []
    original_fn = schemas.column_references

    def spy_column_references(sql_df):
        parsed_sql.extend(row.sql_text for row in sql_df.collect())
        return original_fn(sql_df)

    monkeypatch.setattr(schemas, "column_references", spy_column_references)
    requests = [
        (1, "A", "DEV", "url", "one", None),
        (2, "B", "DEV", "url", "gone", None),
    ]
    result_df = check_tenant_schemas(
        spark.createDataFrame(requests, SCHEMAS["deploy_targets"]),
        extract_catalog(files_df),
        files_df,
        spark.createDataFrame(
            [(1, "DEV", "one", "s", "t", ["b"])], SCHEMAS["tenant_tables"]
        ),
    )
    expected_rows = [(1, "missing_column", "s.t.a"), (2, "no_database", "")]
    assert_rows_equal(result_df.select("target_id", "status", "missing"), expected_rows)
    assert parsed_sql == ["SELECT A FROM s.t"]


def test_many_requests_for_wide_table_do_not_shuffle_one_row_per_column(spark):
    n_requests = 3_000
    columns = [f"c{i}" for i in range(100)]
    model = model_text(f"SELECT {', '.join(columns)} FROM s.t")
    files_df = create_files_df(spark, {f"{MODEL_DIR}/q.tmdl": model})
    requests = [(i, "R", "DEV", "url", f"db{i}", None) for i in range(n_requests)]
    # Databases cycle through three cases: complete, missing a column, and not listed.
    listed_ids = (i for i in range(n_requests) if i % 3 < 2)
    listings = [(i, "DEV", f"db{i}", "s", "t", columns[i % 3 :]) for i in listed_ids]
    result_df = check_tenant_schemas(
        spark.createDataFrame(requests, SCHEMAS["deploy_targets"]),
        extract_catalog(files_df),
        files_df,
        spark.createDataFrame(listings, SCHEMAS["tenant_tables"]),
    )
    expected_results = [
        ("present", ""),
        ("missing_column", "s.t.c0"),
        ("no_database", ""),
    ]
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast), shuffled_rows(spark) as shuffle_counts:
        actual_rows = result_df.select("target_id", "status", "missing").collect()
    assert_rows_equal(
        actual_rows, [(i, *expected_results[i % 3]) for i in range(n_requests)]
    )
    assert 0 < max(shuffle_counts) <= 2 * n_requests


def test_column_references_are_not_reshuffled_at_every_step(spark):
    n_queries = 40
    columns = [f"c{i}" for i in range(100)]
    queries = (
        f"SELECT {', '.join(columns)} FROM s.t LIMIT {i}" for i in range(n_queries)
    )
    files_df = create_files_df(
        spark,
        {f"{MODEL_DIR}/q{i}.tmdl": model_text(sql) for i, sql in enumerate(queries)},
    )
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast), shuffled_rows(spark) as shuffle_counts:
        result_df = check_tenant_schemas(
            spark.createDataFrame(
                [(1, "R", "DEV", "url", "one", None)], SCHEMAS["deploy_targets"]
            ),
            extract_catalog(files_df),
            files_df,
            spark.createDataFrame(
                [(1, "DEV", "one", "s", "t", columns)], SCHEMAS["tenant_tables"]
            ),
        )
        assert_rows_equal(
            result_df.select("status", "missing"), [("present", "")] * n_queries
        )
    assert 0 < sum(shuffle_counts) < 4 * n_queries * len(columns)


# SQL -> expected missing columns (or the status if none), given tables s.t (k, a) and s.u (k, b).
CLAUSE_CASES = {
    "SELECT a FROM s.t WHERE t.x = 'y' AND k > 1": "s.t.x",
    "SELECT a FROM s.t JOIN s.u r ON r.x = t.k": "s.u.x",
    "SELECT b FROM s.t JOIN s.u USING (k, a)": "s.u.a",
    "SELECT count(*) FROM s.t GROUP BY x HAVING sum(y) > 1 ORDER BY z DESC": "s.t.x, s.t.y, s.t.z",
    "SELECT DISTINCT ON (x) a FROM s.t": "s.t.x",
    "SELECT sum(a) OVER w FROM s.t WINDOW w AS (PARTITION BY x)": "s.t.x",
    "SELECT a FROM s.t WHERE a IN (SELECT a FROM s.u)": "s.u.a",
    "SELECT a FROM s.t r WHERE EXISTS (SELECT 1 FROM s.u WHERE r.b) UNION SELECT b FROM s.u r": (
        "s.t.b"
    ),
    "WITH c AS (SELECT a, x FROM s.t) SELECT a FROM c": "s.t.x",
    "WITH c AS (SELECT * FROM s.t) SELECT 1 FROM (SELECT * FROM c) d WHERE d.x = 1": "s.t.x",
    "SELECT x FROM s.t, s.u": "s.t.x, s.u.x",
    "SELECT a, b FROM s.t JOIN s.u USING (k)": "present",
    "SELECT DISTINCT ON (k, abs(a)) a, t.* FROM s.t": "present",
    "SELECT a + 1 n, count(*) m FROM s.t GROUP BY n ORDER BY m DESC NULLS LAST LIMIT 5": "present",
    "SELECT a FROM s.t UNION SELECT b FROM s.u ORDER BY a": "present",
    "SELECT k FROM s.t WHERE EXISTS (SELECT 1 FROM s.u WHERE b = a)": "present",
    "WITH c (p) AS (SELECT a FROM s.t) SELECT 1 FROM c WHERE p > 0": "present",
    "SELECT k FROM s.t WHERE a = current_user AND k::date > now() - INTERVAL '1' DAY": "present",
    "SELECT a FROM s.t WHERE q.a = 1": "unchecked",
    "SELECT a FROM s.t WHERE {{condition}}": "unchecked",
    "SELECT a FROM s.t WHERE a REGEXP x": "unchecked",
    "SELECT a FROM s.t WHERE dateadd(day, 1, a) > k": "unchecked",
    "SELECT a AS n FROM s.t WHERE n > 1": "unchecked",
    "SELECT `x` FROM s.t": "unchecked",
}


@pytest.fixture(scope="module")
def by_clause(spark):
    models = {
        f"{MODEL_DIR}/q{i}.tmdl": model_text(sql) for i, sql in enumerate(CLAUSE_CASES)
    }
    files_df = create_files_df(spark, models)
    listings = [
        (1, "DEV", "one", "s", "t", ["k", "a"]),
        (2, "DEV", "one", "s", "u", ["k", "b"]),
    ]
    result_df = check_tenant_schemas(
        spark.createDataFrame(
            [(1, "R", "DEV", "url", "one", None)], SCHEMAS["deploy_targets"]
        ),
        extract_catalog(files_df),
        files_df,
        spark.createDataFrame(listings, SCHEMAS["tenant_tables"]),
    )
    results_by_file = {
        row.query_file: (row.status, row.missing) for row in result_df.collect()
    }
    return {sql: results_by_file[f"q{i}.sql"] for i, sql in enumerate(CLAUSE_CASES)}


@pytest.mark.parametrize(("sql", "answer"), CLAUSE_CASES.items())
def test_columns_are_checked_in_every_clause(by_clause, sql, answer):
    assert by_clause[sql] == (
        ("missing_column", answer) if "." in answer else (answer, "")
    )
