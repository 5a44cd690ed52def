"""Refresh jobs that execute a report's queries to validate the SQL and its parameters."""

import re
from collections.abc import Sequence
from contextlib import closing
from functools import partial
from itertools import batched

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from sqlinlay.operators import execution, layout, sync
from sqlinlay.operators.calls import extract_calls
from sqlinlay.operators.catalog import extract_catalog
from sqlinlay.operators.counting import count_with_total, marks
from sqlinlay.operators.parameters import bind_parameters
from sqlinlay.plans import folders
from sqlinlay.plans.deploy import select_active_requests
from sqlinlay.session import ActionTimeout, run_as_completed
from sqlinlay.sources.scratch import materialize, new_scratch_path
from sqlinlay.sources.storage import literal_path
from sqlinlay.sources.store import Draft, Store, Version
from sqlinlay.sources.tables import select_report

MAX_CONCURRENT_QUERIES = 8
OUTCOME_WRITE_BATCH_SIZE = 1000

_ATTEMPT_SCHEMA = (
    "sql_md5 string, status string, n_rows bigint, failure string, result string"
)

# Infrastructure errors: the connection, resource, system and file-read SQLSTATE classes, cancelled
# jobs, and JVM-level failures. Query errors: any other SQLSTATE, and exceptions thrown by the
# functions a query calls.
_INFRA_ERROR_PATTERN = re.compile(
    r"SQLSTATE: (?:08|53|57|58|KD)|JOB_CANCELLED|java\.(?:io|net|nio)\.|FetchFailed|OutOfMemory"
)
_QUERY_ERROR_PATTERN = re.compile(
    r"SQLSTATE: |java\.(?:lang|time|util)\.[\w.]*Exception"
)
# Errors that writing a result cannot cause: cardinality violations, data exceptions, user-raised
# errors, read failures and cancellation.
_NON_WRITE_ERROR_PATTERN = re.compile(r"SQLSTATE: (?:21|22|P0|KD)|JOB_CANCELLED")

# Data types that Parquet does not support, matched against the type's JSON representation.
_UNSUPPORTED_TYPE_PATTERN = re.compile(r'(?:^|[tT]ype":)"interval"|"fields":\[\]')


def refresh_report(
    files: DataFrame,
    report: str,
    warehouse: SparkSession,
    store: Store,
    max_concurrency: int = MAX_CONCURRENT_QUERIES,
    timeout: float | None = None,
) -> Version:
    """Execute a report's queries against the tables registered in the ``warehouse`` session.

    Writes ``outcomes`` with each query's status (``ok``, ``failed`` or ``unbound``) and the Parquet
    path of its output in ``result``. A query that exceeds ``timeout`` seconds is cancelled and
    marked as failed. A storage or cluster error aborts the job and cancels any queries that are
    still running.
    """
    [files] = select_report(report, files)
    with store.commit() as draft:
        bound = bind_parameters(extract_catalog(files), files).withColumn(
            "error", F.lit(None)
        )
        keys = ["root", "fingerprint", "query_file"]
        draft.write(
            "outcomes",
            _execute_queries(bound, keys, warehouse, draft, max_concurrency, timeout),
        )
    return draft


def refresh_folder_tree(
    folder: str,
    report: str,
    warehouse: SparkSession,
    store: Store,
    max_concurrency: int = MAX_CONCURRENT_QUERIES,
    timeout: float | None = None,
) -> Version:
    """Sync one report in a folder, then execute every call in the synced model files on disk.

    Writes the outputs of :func:`folders.sync_folder_tree` plus ``calls``, with outcomes as in
    :func:`refresh_report`. ``rewritten`` flags the calls in files that the sync updated.
    """
    synced = folders.sync_folder_tree(folder, store, report)
    rewritten = sync.updates(synced.read("outcomes")).select(
        "path", F.lit(True).alias("rewritten")
    )
    with store.commit() as draft:
        _, files = folders.read_exported_report(synced, report)
        calls = layout.with_root(
            extract_calls(files), layout.find_all_roots(files), listing=files
        )
        bound = bind_parameters(calls.dropna(subset="root"), files)
        bound = bound.join(rewritten, "path", "left").fillna({"rewritten": False})
        keys = ["path", "call_idx", "rewritten"]
        draft.write(
            "calls",
            _execute_queries(bound, keys, warehouse, draft, max_concurrency, timeout),
        )
    return draft


def refresh_all_tenants(
    targets: DataFrame,
    files: DataFrame,
    connect: execution.ConnectionFactory,
    store: Store,
) -> Version:
    """Run every active request's report against that tenant's database.

    Writes ``outcomes`` per request and query, ``counts`` per request, and ``rejected``.
    """
    with store.commit() as draft:
        requests = select_active_requests(draft, targets, files)
        queries = execution.build_tenant_queries(
            requests, materialize(extract_catalog(files)), files
        )
        outcomes = draft.write("outcomes", execution.run_on_tenants(queries, connect))
        is_ok = F.col("status") == "ok"
        has_parameters = F.col("n_bound") + F.col("n_unbound") > 0
        indicators = marks(
            outcomes,
            "target_id",
            n_queries=F.lit(True),
            n_ok=is_ok,
            n_with_parameters=has_parameters,
            n_with_parameters_ok=has_parameters & is_ok,
        )
        draft.attach(counts=count_with_total("target_id", indicators))
    return draft


def _execute_queries(
    bound: DataFrame,
    keys: list[str],
    warehouse: SparkSession,
    draft: Draft,
    max_concurrency: int,
    timeout: float | None,
) -> DataFrame:
    """Execute bound queries; return ``keys`` with ``status``, ``n_rows``, ``error`` and ``result``.

    Each query runs as a separate Spark job, so distinct SQL texts are streamed to the driver and
    submitted as slots free up. Rows that already have an ``error`` fail without being executed.
    """
    spark = draft.spark
    attempts_path = new_scratch_path(draft.spark, "attempts")
    sql = F.when(
        (F.col("n_unbound") == 0) & F.col("error").isNull(), F.col("bound_sql")
    )
    queries = materialize(
        bound.select(*keys, "error", sql.alias("sql"), F.md5(sql).alias("sql_md5"))
    )
    execute = partial(_execute_query, warehouse, draft.new_tree("results"))
    distinct_queries = (
        queries.select("sql_md5", "sql").dropna().distinct().toLocalIterator()
    )
    action_timeout = timeout and ActionTimeout(
        timeout, partial(_build_failed_attempt, f"cancelled after {timeout} seconds")
    )
    attempts = _create_attempts_df(spark, [])
    with closing(
        run_as_completed(
            warehouse, execute, distinct_queries, max_concurrency, action_timeout
        )
    ) as completed:
        for batch in batched(completed, OUTCOME_WRITE_BATCH_SIZE):
            _create_attempts_df(spark, batch).write.parquet(
                attempts_path, mode="append"
            )
            attempts = spark.read.schema(_ATTEMPT_SCHEMA).parquet(
                literal_path(attempts_path)
            )
    skipped_status = F.nvl2("error", F.lit("failed"), F.lit("unbound"))
    return queries.join(attempts, "sql_md5", "left").select(
        *keys,
        F.coalesce("status", skipped_status).alias("status"),
        "n_rows",
        F.coalesce("failure", "error").alias("error"),
        "result",
    )


def _create_attempts_df(spark: SparkSession, attempts: Sequence[dict]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_ATTEMPT_SCHEMA))
    return spark.createDataFrame(pa.Table.from_pylist(attempts, schema)).coalesce(1)


def _execute_query(warehouse: SparkSession, results: str, query: Row) -> dict:
    def handle_error(error: Exception) -> dict:
        if _is_infra_error(error):
            raise error
        return _build_failed_attempt(str(error).strip(), query)

    try:
        df = execution.run_read_only_sql(warehouse, query.sql)
    except (execution.NotAQueryError, PySparkException, Py4JJavaError) as error:
        return handle_error(error)
    df = df.toDF(*_deduplicate_column_names(df.columns))
    observation = Observation()
    df = df.select(*map(_cast_unsupported_type, df.schema))
    output_path = f"{results}/{query.sql_md5}.parquet"
    try:
        df.observe(observation, F.count("*").alias("n_rows")).write.parquet(output_path)
    except (PySparkException, Py4JJavaError) as write_error:
        if _NON_WRITE_ERROR_PATTERN.search(_extract_error_message(write_error)):
            return handle_error(write_error)
        # Otherwise, treat it as a query error only if it also fails against the noop sink.
        try:
            df.write.save(format="noop", mode="append")
        except (PySparkException, Py4JJavaError) as error:
            return handle_error(error)
        raise
    return {
        "sql_md5": query.sql_md5,
        "status": "ok",
        "result": output_path,
        **observation.get,
    }


def _build_failed_attempt(reason: str, query: Row) -> dict:
    return {"sql_md5": query.sql_md5, "status": "failed", "failure": reason}


def _is_infra_error(error: Exception) -> bool:
    """Return whether storage or the cluster failed. PySpark exceptions count as query errors."""
    message = _extract_error_message(error)
    is_infra_message = _INFRA_ERROR_PATTERN.search(
        message
    ) or not _QUERY_ERROR_PATTERN.search(message)
    return isinstance(error, Py4JJavaError) and bool(is_infra_message)


def _extract_error_message(error: Exception) -> str:
    """Return the top-level error message, without the stack trace or chained causes."""
    text = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return text.partition("\n\tat ")[0]


def _cast_unsupported_type(field: StructField) -> Column:
    column = F.col("`" + field.name.replace("`", "``") + "`")
    return (
        column.cast("string")
        if _UNSUPPORTED_TYPE_PATTERN.search(field.dataType.json())
        else column
    )


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Append underscores to duplicate column names, which are valid in a query but not a table."""
    unique_names: list[str] = []
    for name in names:
        while name.lower() in map(str.lower, unique_names):
            name += "_"
        unique_names.append(name)
    return unique_names
