"""Check every exact query against its brute-force reference and its SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from sqlinlay import queries
from sqlinlay.operators import catalog, sync
from sqlinlay.queries import sql
from tests.brute_force.results import EXACT_QUERY_NAMES
from tests.made_up import model_text
from tests.support import assert_rows_equal, create_files_df, create_queries_df


def run_duckdb_query(name, data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql.get_statement(name)).fetchall()


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Yield a future per selected query. Run concurrently, as such small queries mostly wait."""

    def collect_query(name):
        return queries.get_query_registry()[name](spark, data_dir).collect()

    tests = [item for item in request.session.items if "running" in item.fixturenames]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(collect_query, name) for name in dict.fromkeys(names)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_brute_force(running, expected, name):
    assert_rows_equal(running[name].result(), getattr(expected, name)())


@pytest.mark.parametrize(
    "name", [name for name in sql.names() if name in EXACT_QUERY_NAMES]
)
def test_query_matches_sql_statement(running, data_dir, name):
    assert_rows_equal(running[name].result(), run_duckdb_query(name, data_dir))


def test_parameterized_query_matches_sql_statement(spark, samples):
    sample_dir = str(samples / "sf0.01")
    rows = queries.deployment.run_query(spark, sample_dir).collect()
    expected_amounts = {
        row[:3]: row[3] for row in run_duckdb_query("run_query", sample_dir)
    }
    assert {row[:3]: row.amount for row in rows} == pytest.approx(expected_amounts)


def test_synthetic_corpus_yields_expected_catalog_and_sync_counts(spark):
    """Check 15 synthetic reports in three directory layouts, each with one file per test case."""
    models, edits = {}, {}
    for report_idx in range(15):
        report = f"R{report_idx}"
        layout = [f"{report}.SemanticModel/definition", "Model", "SemanticModel"][
            report_idx % 3
        ]
        sqls = [f"SELECT a FROM orders WHERE id = {report_idx}{n}" for n in range(7)]
        sqls[4] += " AND state = '{{state}}'"
        second_call = model_text(sqls[5] + " LIMIT 1") if report_idx % 5 == 0 else ""
        cases = {
            "Same.tmdl": (model_text(sqls[0]), sqls[0]),
            "Layout.tmdl": (
                model_text(sqls[1]),
                sqls[1].lower().replace(" from", "\nfrom"),
            ),
            "Inline.tmdl": (model_text(sqls[2]), sqls[2] + " LIMIT 5"),
            "Fenced.tmdl": (model_text(sqls[3], fenced=True), sqls[3] + " LIMIT 5"),
            "Bound.tmdl": (model_text(sqls[4]), sqls[4] + " LIMIT 5"),
            "Twin.tmdl": (model_text(sqls[0]), None),
            "Write.tmdl": (model_text("DELETE FROM orders"), None),
            "Plain.tmdl": ("table Plain", sqls[0]),
            "Several.tmdl": (model_text(sqls[5]) + second_call, sqls[5]),
            "Notes.txt": (model_text(sqls[6]), None),
        }
        for name, (body, edit) in cases.items():
            models[f"{report}/{layout}/tables/{name}"] = body
            if edit:
                edits[f"{report}/queries/{name.lower().replace('.tmdl', '.sql')}"] = (
                    edit
                )
    files_df = create_files_df(spark, models)
    catalog_df = catalog.extract_catalog(files_df)
    assert (catalog_df.count(), catalog.name_conflicts(catalog_df).count()) == (93, 3)
    status_counts_df = (
        sync.sync_queries(create_queries_df(spark, edits), files_df)
        .groupBy("status")
        .count()
    )
    assert dict(status_counts_df.collect()) == {
        "not_syncable": 35,
        "unmatched": 10,
        "multi_call": 2,
        "unchanged": 28,
        "updated": 30,
    }
