"""Run catalog SQL on Spark or on each tenant's database."""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import closing, suppress
from functools import partial
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlinlay.distributed.evaluation import (
    append_result_columns,
    estimate_task_count,
    with_struct_fields,
)
from sqlinlay.functions import declarations, sql_text
from sqlinlay.operators.binding import bind
from sqlinlay.operators.parameters import with_parameters
from sqlinlay.operators.tenants import join_requests
from sqlinlay.sources.storage import literal_path

# Opens a DB-API connection, given a request's URL and database name.
ConnectionFactory = Callable[[str, str], Any]

CONNECTIONS_PER_DATABASE = 16


class NotAQueryError(ValueError):
    """Raised when a statement is rejected because it does not parse as a read-only query."""


def create_warehouse_session(
    spark: SparkSession, folder: str, tables: Collection[str]
) -> SparkSession:
    """Create an isolated session with the caller's config, in which SQL can read only ``tables``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    for name in tables:
        session.read.parquet(literal_path(f"{folder}/{name}.parquet")).createTempView(
            name
        )
    return session


def run_read_only_sql(
    spark: SparkSession, sql: str, args: dict[str, Any] | None = None
) -> DataFrame:
    """Run ``sql`` with ``spark.sql``, rejecting anything other than a read-only query.

    Spark executes commands eagerly, and checking the first keyword would miss statements such as
    ``WITH ... INSERT``. ``DESCRIBE QUERY`` accepts only a query and does not run it.
    """
    try:
        spark.sql(f"DESCRIBE QUERY {sql}", args=args)
    except ParseException as error:
        raise NotAQueryError(
            f"not a pure query: {error.getMessage().strip()}"
        ) from error
    return spark.sql(sql, args=args)


def run_query(
    spark: SparkSession,
    sql: str,
    values: Mapping[str, Any],
    identifiers: Collection[str] = (),
) -> DataFrame:
    """Run a query with ``{{name}}`` placeholders over the session's tables.

    Values are bound as parameters, never interpolated; see :func:`sqlinlay.operators.binding.bind`.
    """
    return run_read_only_sql(spark, *bind(sql, values, identifiers))


def build_tenant_queries(
    requests: DataFrame, catalog: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one row per catalog query and request for its report, bound as in the retargeted model.

    ``blocked`` is ``not_retargeted`` if the query's model lacks a connection parameter,
    ``unbound`` if a placeholder has no value, and null if the query can be run.
    """
    query_requests = join_requests(with_parameters(catalog, files), requests)
    connection_columns = {declarations.URL: "url", declarations.DATABASE: "db_name"}
    overrides = F.map_from_arrays(
        F.lit(list(connection_columns)), F.array(*connection_columns.values())
    )
    values = F.transform_values(
        "parameters",
        lambda name, value: F.coalesce(F.try_element_at(overrides, name), value),
    )
    lacks_connection = F.exists(
        F.map_keys(overrides),
        lambda name: F.try_element_at("parameters", name).isNull(),
    )
    blocked_reason = F.when(lacks_connection, "not_retargeted").when(
        F.col("n_unbound") > 0, "unbound"
    )
    return with_struct_fields(
        query_requests, sql_text.fill_placeholders("sql_text", values)
    ).select(
        "target_id",
        "root",
        "fingerprint",
        "query_file",
        "env",
        "url",
        "db_name",
        "bound_sql",
        "n_bound",
        "n_unbound",
        blocked_reason.alias("blocked"),
    )


def run_on_tenants(
    queries: DataFrame,
    connect: ConnectionFactory,
    connections_per_database: int = CONNECTIONS_PER_DATABASE,
) -> DataFrame:
    """Run :func:`build_tenant_queries` rows from the executors; add ``status``, ``n_rows`` and ``error``.

    ``status`` is ``ok``, ``failed``, ``unreachable``, or the reason the query was blocked. Row counts
    are pushed down to the database, so no result sets are transferred. Nothing is committed, so task
    retries are safe; ``connect`` should still use a read-only account.
    """
    salt = F.pmod(F.xxhash64("root", "fingerprint"), F.lit(connections_per_database))
    partitioned = (
        queries.withColumn("probe", sql_text.row_count_query("bound_sql"))
        .drop("bound_sql")
        .repartition(estimate_task_count(queries), "url", "db_name", salt)
        .sortWithinPartitions("url", "db_name", "blocked")
    )
    result_fields = StructType.fromDDL("status string, n_rows bigint, error string")
    schema = StructType([*partitioned.drop("blocked", "probe").schema, *result_fields])
    return partitioned.mapInArrow(partial(_probe_batches, connect), schema)


def _probe_batches(
    connect: ConnectionFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"status": pa.string(), "n_rows": pa.int64(), "error": pa.string()}
    )
    for batch in batches:
        rows = batch.select(["url", "db_name", "blocked", "probe"]).to_pylist()
        results = []
        for (url, db_name, blocked_reason), group in groupby(
            rows, lambda row: (row["url"], row["db_name"], row["blocked"])
        ):
            count_queries = [row["probe"] for row in group]
            if blocked_reason:
                results += [{"status": blocked_reason}] * len(count_queries)
            else:
                results += _probe_database(
                    partial(connect, url, db_name), count_queries
                )
        yield append_result_columns(
            batch.drop_columns(["blocked", "probe"]), results, schema
        )


def _probe_database(
    connect: Callable[[], Any], count_queries: list[str | None]
) -> list[dict]:
    try:
        connection = connect()
    except Exception as error:
        return [{"status": "unreachable", "error": str(error)}] * len(count_queries)

    def run_count_query(sql: str | None) -> dict:
        if sql is None:
            return {"status": "failed", "error": "not a single statement"}
        try:
            with closing(connection.cursor()) as cursor:
                cursor.execute(sql)
                return {"status": "ok", "n_rows": cursor.fetchall()[0][0]}
        except Exception as error:
            return {"status": "failed", "error": str(error)}
        finally:
            with suppress(Exception):
                connection.rollback()

    with closing(connection):
        return [run_count_query(sql) for sql in count_queries]
