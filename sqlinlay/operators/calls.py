"""Extract native-query calls from model files, one row per call. No step here requires a join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small, with_struct_fields
from sqlinlay.functions import formula, sql_text
from sqlinlay.functions.text import count_where, let, make_struct
from sqlinlay.operators.layout import model_files


def filter_files_with_calls(files: DataFrame) -> DataFrame:
    """Return the model files that mention the call. This cheap prefilter avoids parsing the rest."""
    return repartition_if_small(model_files(files.filter(formula.has_call("text"))))


def locate_calls(files: DataFrame) -> DataFrame:
    """Return each call's status and, if found, the span of its SQL argument in code points."""
    call_sites = filter_files_with_calls(files).select(
        "path", "text", F.inline(formula.call_sites("text"))
    )
    return call_sites.select(
        "path",
        "call_idx",
        "status",
        formula.argument_position("text", F.col("call_idx"), F.col("offset")).alias(
            "arg_pos"
        ),
        F.length("argument").alias("arg_len"),
    )


def extract_calls(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``(path, call_idx, sql_text, placeholders, error)`` plus ``passthrough_cols``.

    Emits a row for each call that contains SQL. Unparseable calls get the error ``malformed``.
    """
    is_malformed = F.col("status") == "malformed"
    return (
        filter_files_with_calls(files)
        .select("path", *passthrough_cols, F.inline(formula.calls("text")))
        .filter(F.col("sql_text").isNotNull() | is_malformed)
        .select(
            "path",
            "call_idx",
            *passthrough_cols,
            "sql_text",
            "placeholders",
            F.when(is_malformed, F.col("status")).alias("error"),
        )
    )


def malformed_calls(calls: DataFrame) -> DataFrame:
    """Return the :func:`extract_calls` rows that have an error and should be quarantined."""
    return calls.filter(F.col("error").isNotNull()).select("path", "call_idx", "error")


def classify_statements(calls: DataFrame) -> DataFrame:
    """Return each embedded statement's first word and whether it is cataloged as a read query."""
    return (
        calls.filter(F.col("sql_text").isNotNull())
        .select("path", "call_idx", sql_text.first_word("sql_text").alias("first_word"))
        .withColumn("is_read", F.col("first_word").isin(*sql_text.READ_KEYWORDS))
    )


def audit_call_counts(files: DataFrame) -> DataFrame:
    """Return the files that sync rejects because they do not contain exactly one call with SQL."""
    counts = let(
        formula.calls("text"),
        lambda calls: make_struct(
            n_keywords=F.size(calls).cast("long"),
            n_calls=count_where(calls, lambda call: call.sql_text.isNotNull()),
            n_malformed=count_where(calls, lambda call: call.status == "malformed"),
        ),
    )
    problem = F.when(F.col("n_calls") == 0, "no_call").otherwise("multi_call")
    return (
        with_struct_fields(filter_files_with_calls(files), counts)
        .filter(F.col("n_calls") != 1)
        .select(
            "path", problem.alias("problem"), "n_keywords", "n_calls", "n_malformed"
        )
    )
