"""Validate deployment requests and retarget reports to each requesting tenant's database."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import with_struct_fields
from sqlinlay.distributed.skew import (
    get_last_row_per_key,
    skewed_block_join,
    salted_join,
)
from sqlinlay.functions import declarations, paths
from sqlinlay.functions.text import is_blank, let, make_struct
from sqlinlay.operators.parameters import is_parameter_file, parameter_files

DEPLOYMENT_KEY = ("report", "env", "db_name")
REQUEST_ORDER = ("requested_at", "target_id")


def filter_deployment_files(files: DataFrame) -> DataFrame:
    """Return the entries that deployment requests depend on: parameter files and report folders."""
    folders = files.select(
        F.col("report").alias("path"), "report", F.lit(True).alias("is_dir")
    )
    param_files = files.filter(is_parameter_file()).select(*folders.columns, "text")
    return param_files.unionByName(folders.distinct(), allowMissingColumns=True)


def screen_targets(targets: DataFrame, files: DataFrame) -> DataFrame:
    """Deduplicate and validate requests, adding a rejection ``reason`` that is null if valid."""
    reports = files.groupBy("report").agg(
        F.bool_or(is_parameter_file()).alias("has_parameters")
    )
    reason = (
        F.when(reduce(or_, map(is_blank, (*DEPLOYMENT_KEY, "url"))), "incomplete")
        .when(F.col("has_parameters").isNull(), "unknown_report")
        .when(~F.col("has_parameters"), "no_parameter_file")
    )
    joined = salted_join(
        targets.distinct(), reports, ["report"], "left", by="target_id"
    )
    return joined.select(*targets.columns, reason.alias("reason"))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation, including superseded ones."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected_targets(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their ``reason``."""
    return validated.filter(F.col("reason").isNotNull())


def get_active_targets(validated: DataFrame) -> DataFrame:
    """Return the latest accepted request for each report, environment and database."""
    return get_last_row_per_key(accepted(validated), DEPLOYMENT_KEY, REQUEST_ORDER)


def get_target_statuses(validated: DataFrame, active: DataFrame) -> DataFrame:
    """Return each request's ``status`` and, unless it was rejected, the current ``active_id``."""
    active_ids = active.select(*DEPLOYMENT_KEY, F.col("target_id").alias("active_id"))
    status = F.when(F.col("target_id") == F.col("active_id"), "active").otherwise(
        "superseded"
    )
    return salted_join(
        validated, active_ids, DEPLOYMENT_KEY, "left", by="target_id", ways=2
    ).select(
        "target_id",
        F.coalesce("reason", status).alias("status"),
        F.when(F.col("reason").isNull(), F.col("active_id")).alias("active_id"),
    )


def join_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each row to every request for its report. ``df`` must have ``path`` and ``report``."""
    return skewed_block_join(df, requests, "report", by=("path", "target_id"))


def retarget_parameters(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return a retargeted copy of each of a report's parameter files for each of its requests."""
    return _retarget_parameter_files(parameter_files(files), requests).select(
        "target_id", "path", *DEPLOYMENT_KEY, _retarget_status(), "new_text"
    )


def set_connection(files: DataFrame, url: str, db_name: str) -> DataFrame:
    """Retarget all parameter files to one database; return ``(path, report, status, new_text)``."""
    rendered = let(
        declarations.connection_template("text"),
        lambda template: declarations.render_connection_template(
            template, F.lit(url), F.lit(db_name)
        ),
    )
    retargeted = with_struct_fields(
        parameter_files(files), make_struct(new_text=rendered)
    )
    return retargeted.select("path", "report", _retarget_status(), "new_text")


def build_tenant_copies(
    requests: DataFrame, files: DataFrame, updated: DataFrame
) -> DataFrame:
    """Build the synced model files and parameter files for each request's copy of its report.

    ``change`` is ``sql``, ``parameters`` or ``both``, or null if the copy matches the stored
    file. ``unset`` flags a parameter file that is missing a connection parameter.
    """
    synced = updated.select("path", "report", F.col("new_text").alias("synced"))
    param_files = (
        parameter_files(files)
        .join(synced.drop("report"), "path", "left")
        .withColumns({"stored": F.col("text"), "text": F.coalesce("synced", "text")})
    )
    final_text = F.coalesce("new_text", "text")
    retargeted = _retarget_parameter_files(param_files, requests).select(
        "target_id",
        "path",
        "env",
        "db_name",
        F.when(final_text.eqNullSafe(F.col("stored")), None)
        .when(F.col("synced").isNull(), "parameters")
        .when(final_text == F.col("synced"), "sql")
        .otherwise("both")
        .alias("change"),
        final_text.alias("new_text"),
        F.col("new_text").isNull().alias("unset"),
    )
    table_files = synced.filter(~F.col("path").endswith(paths.PARAMETER_FILE_SUFFIX))
    return retargeted.union(
        join_requests(table_files, requests).select(
            "target_id", "path", "env", "db_name", F.lit("sql"), "synced", F.lit(False)
        )
    )


def audit_connections(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Check whether each parameter file's stored URL and database match a deployment request.

    Requests are aggregated to one row per prefix of ``(report, db_name, url)``, and each file is
    joined on its three prefixes. This avoids a many-to-many join between a report's files and
    its requests.
    """
    param_values = declarations.values("text")
    stored = parameter_files(files).select(
        "path",
        "report",
        F.try_element_at(param_values, F.lit(declarations.URL)).alias("url"),
        F.try_element_at(param_values, F.lit(declarations.DATABASE)).alias("db_name"),
    )
    join_key = F.array("report", "db_name", "url")
    key_prefixes = F.explode(
        F.transform(join_key, lambda _, i: F.slice(join_key, 1, i + 1))
    )
    request_prefixes = (
        requests.withColumn("address", key_prefixes)
        .groupBy("address")
        .agg(F.min("target_id").alias("target_id"))
    )
    file_prefixes = stored.withColumn("address", key_prefixes)
    match_length = F.when(F.col("target_id").isNotNull(), F.size("address")).otherwise(
        0
    )
    best_matches = (
        salted_join(
            file_prefixes, request_prefixes, ["address"], "left", by="path", ways=2
        )
        .groupBy(*stored.columns)
        .agg(
            F.max(match_length).alias("agreement"),
            F.max_by("target_id", match_length).alias("closest"),
        )
    )
    is_complete = F.col("url").isNotNull() & F.col("db_name").isNotNull()
    status_by_length = F.lit(["no_target", "wrong_database", "wrong_url", "on_target"])
    return best_matches.select(
        *stored.columns,
        F.when(is_complete, F.get(status_by_length, "agreement"))
        .otherwise("incomplete")
        .alias("status"),
        F.when(is_complete & (F.col("agreement") >= 2), F.col("closest")).alias(
            "target_id"
        ),
    )


def _retarget_parameter_files(param_files: DataFrame, requests: DataFrame) -> DataFrame:
    """Render each parameter file for every request for its report, parsing the file only once."""
    templates = with_struct_fields(
        param_files, make_struct(template=declarations.connection_template("text"))
    )
    rendered = declarations.render_connection_template(
        F.col("template"), F.col("url"), F.col("db_name")
    )
    return with_struct_fields(
        join_requests(templates, requests), make_struct(new_text=rendered)
    )


def _retarget_status() -> Column:
    return (
        F.when(F.col("new_text").isNull(), "missing_parameter")
        .when(F.col("new_text") == F.col("text"), "unchanged")
        .otherwise("retargeted")
        .alias("status")
    )
