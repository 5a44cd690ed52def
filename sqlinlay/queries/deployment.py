"""Queries for model parameters, tenant deployments and report refreshes."""

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sqlinlay.operators import execution, parameters, schemas, summaries, tenants
from sqlinlay.operators.calls import extract_calls
from sqlinlay.operators.catalog import extract_catalog
from sqlinlay.plans import deploy, folders, refresh
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.store import Store
from sqlinlay.sources.tables import Tables, select_report

# The default report to refresh, and the warehouse tables available to its SQL.
DEFAULT_REPORT = "Trade Overview"
WAREHOUSE_TABLES = "region nation customer supplier part orders lineitem events".split()

ORDER_LINES_QUERY = """
WITH picked AS (
    SELECT o_orderkey, o_orderpriority FROM {{head}}
    WHERE o_orderstatus = '{{state}}' AND o_orderpriority NOT LIKE '%{{skip}}%'
)
SELECT o_orderpriority, l_returnflag, count(*) AS n_lines, sum(l_extendedprice) AS amount
FROM picked JOIN lineitem ON l_orderkey = o_orderkey
WHERE l_quantity >= {{least}}
GROUP BY o_orderpriority, l_returnflag;
"""
ORDER_LINES_PARAMS = {"head": "orders", "state": "F", "skip": "LOW", "least": 10}


def model_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters declared by each model."""
    return parameters.model_parameters(Tables(spark, data_dir).files)


def audit_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each placeholder in embedded SQL refers to a declared parameter."""
    files = Tables(spark, data_dir).files
    return parameters.audit_placeholders(extract_calls(files), files)


def unused_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared parameters that are not referenced by their model's embedded SQL."""
    files = Tables(spark, data_dir).files
    return parameters.find_unused_parameters(extract_calls(files), files)


def bind_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog query's SQL with its model's parameter values bound."""
    files = Tables(spark, data_dir).files
    bound = parameters.bind_parameters(extract_catalog(files), files)
    return bound.select("root", "fingerprint", "bound_sql", "n_bound", "n_unbound")


def validate_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the deployment requests and return each one's status and the active request."""
    tables = Tables(spark, data_dir)
    version = deploy.validate_targets(
        tables.targets, tables.files, Store.temporary(spark)
    )
    return version.read("statuses")


def audit_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model's stored connection matches an active request."""
    tables = Tables(spark, data_dir)
    requests = tenants.get_active_targets(
        tenants.screen_targets(tables.targets, tables.files)
    )
    return tenants.audit_connections(requests, tables.files)


def retarget_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retarget job and return the parameter files generated for each active request."""
    tables = Tables(spark, data_dir)
    version = deploy.retarget_parameters(
        tables.targets, tables.files, Store.temporary(spark)
    )
    return version.read("parameter_files")


def onboard_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a synced, retargeted report copy per active request and return the changed files."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark)
    version = deploy.onboard_tenants(
        tables.targets, tables.queries, tables.files, store
    )
    return version.read("changed_files")


def check_tenant_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each tenant's schema contains the tables and columns its queries read."""
    tables = Tables(spark, data_dir)
    requests = tenants.get_active_targets(
        tenants.screen_targets(tables.targets, tables.files)
    )
    catalog = extract_catalog(tables.files)
    return schemas.check_tenant_schemas(
        materialize(requests), catalog, tables.files, tables.listings
    )


def release_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report passes the extraction, sync, parameter and refresh checks."""
    tables = Tables(spark, data_dir)
    return summaries.check_release_readiness(tables.queries, tables.files, tables.runs)


def refresh_report(
    spark: SparkSession, data_dir: str, report: str = DEFAULT_REPORT
) -> DataFrame:
    """Run a report's queries against the warehouse and return their statuses and row counts."""
    warehouse = execution.create_warehouse_session(spark, data_dir, WAREHOUSE_TABLES)
    files = Tables(spark, data_dir).files
    version = refresh.refresh_report(files, report, warehouse, Store.temporary(spark))
    return version.read("outcomes").drop("result")


def refresh_folder_tree(
    spark: SparkSession, data_dir: str, report: str = DEFAULT_REPORT
) -> DataFrame:
    """Export a report to a folder, sync it, execute every call and return the outcomes."""
    tables = Tables(spark, data_dir)
    queries, files = select_report(report, tables.queries, tables.files)
    folder = folders.unpack_tables(queries, files, Store.temporary(spark)).tree(
        "reports"
    )
    warehouse = execution.create_warehouse_session(spark, data_dir, WAREHOUSE_TABLES)
    version = refresh.refresh_folder_tree(
        folder, report, warehouse, Store.temporary(spark)
    )
    return version.read("calls").drop("result")


def run_query(
    spark: SparkSession,
    data_dir: str,
    sql: str = ORDER_LINES_QUERY,
    values: Mapping[str, Any] = ORDER_LINES_PARAMS,
    identifiers: Collection[str] = ("head",),
    tables: Collection[str] = ("orders", "lineitem"),
) -> DataFrame:
    """Run a parameterized query.

    The default query aggregates the line items of finished orders by priority and return flag.
    """
    warehouse = execution.create_warehouse_session(spark, data_dir, tables)
    return execution.run_query(warehouse, sql, values, identifiers)
