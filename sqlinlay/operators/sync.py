"""Sync edited query files back into their model files.

Every step before patching operates on links (see :mod:`sqlinlay.operators.matching`). Full file
contents are joined in only for queries whose canonical SQL changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small, with_struct_fields
from sqlinlay.distributed.skew import with_group_aggregates
from sqlinlay.functions import formula, paths, sql_text
from sqlinlay.functions.text import let, make_struct
from sqlinlay.operators.calls import filter_files_with_calls
from sqlinlay.operators.layout import model_files
from sqlinlay.operators.matching import link_queries, match_queries
from sqlinlay.sources.scratch import materialize

OUTCOME_COLUMNS = ("query_path", "report", "report_dir", "path", "status", "new_text")


def sync_queries(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Return each query file's sync outcome, with the full patched model text if ``updated``."""
    return sync_links(link_queries(queries, files), queries, files)


def sync_links(links: DataFrame, queries: DataFrame, files: DataFrame) -> DataFrame:
    """Return sync outcomes for ``links``, which must include every link to the models it references.

    If several readable query files target the same model file, the one with the greatest path takes
    precedence. ``links`` is read several times, so it should be materialized.
    """
    ranked = with_group_aggregates(
        links, ["path"], by="query_path", winner=F.max("query_path")
    )
    classified = ranked.withColumn(
        "status",
        F.when(~F.col("syncable"), "not_syncable")
        .when(F.col("query_form").isNull(), "unreadable")
        .when(F.col("path").isNull(), "unmatched")
        .when(F.col("n_calls") > 1, "multi_call")
        .when(F.col("n_calls") == 0, "no_call")
        .when(F.col("query_path") != F.col("winner"), "superseded")
        .when(F.col("query_form") == F.col("model_form"), "unchanged"),
    )
    unpatched = classified.filter(F.col("status").isNotNull()).withColumn(
        "new_text", F.lit(None)
    )
    drifted = classified.filter(F.col("status").isNull()).drop("status")

    is_changed = F.col("patched") != F.col("text")
    patch_outcome = make_struct(
        status=F.when(~is_changed, "no_text_change")
        .when(~F.col("safe"), "unsafe_patch")
        .otherwise("updated"),
        new_text=F.when(is_changed & F.col("safe"), F.col("patched")),
    )
    patched = with_struct_fields(
        _with_patch(with_texts(drifted, queries, files)), patch_outcome
    )
    return patched.select(*OUTCOME_COLUMNS).union(unpatched.select(*OUTCOME_COLUMNS))


def updates(outcomes: DataFrame) -> DataFrame:
    """Return ``(path, report, query_path, new_text)`` for each model file that sync rewrites."""
    updated = outcomes.filter(F.col("status") == "updated")
    return updated.select(
        "path", paths.report_name("path").alias("report"), "query_path", "new_text"
    )


def apply_updates(files: DataFrame, model_updates: DataFrame) -> DataFrame:
    """Return all model files with :func:`updates` applied, flagging those that were ``rewritten``."""
    return (
        model_files(files)
        .join(model_updates.drop("report"), "path", "left")
        .select(
            "path",
            "report",
            F.col("new_text").isNotNull().alias("rewritten"),
            "query_path",
            F.coalesce("new_text", "text").alias("text"),
        )
    )


def filter_comparable_links(links: DataFrame) -> DataFrame:
    """Return links from a readable query file to a model file with exactly one call containing SQL."""
    return links.filter(F.col("n_calls") == 1)


def filter_drifted_links(links: DataFrame) -> DataFrame:
    """Return comparable links whose query and model SQL differ in more than formatting."""
    return filter_comparable_links(links).filter(
        F.col("query_form") != F.col("model_form")
    )


def with_texts(links: DataFrame, queries: DataFrame, files: DataFrame) -> DataFrame:
    """Add the query's ``sql_text`` and the model's ``text`` and single ``call`` to each link.

    Each text is shuffled at most once. The edited SQL is materialized first so that Spark has
    accurate size statistics. When it is small enough to broadcast, as with a typical day's edits,
    the model texts are not shuffled at all.
    """
    edited = materialize(
        links.join(queries.select("query_path", "sql_text"), "query_path")
    )
    models = filter_files_with_calls(files).select("path", "text").join(edited, "path")
    return with_struct_fields(models, make_struct(call=formula.only_call("text")))


def detect_drift(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Return the canonical query and model SQL of each comparable link, and whether they differ.

    Nearly every link needs its full SQL here, so each side is canonicalized before the join and no
    digest is used. Models are joined last, so their text is not shuffled if they are read from a
    landed table.
    """

    def canonicalize_single_call(calls: Column) -> Column:
        canonical_calls = F.transform(
            calls,
            lambda x: make_struct(
                call_idx=x.call_idx, model_canon=sql_text.canonical(x.sql_text)
            ),
        )
        return F.when(F.size(calls) == 1, canonical_calls)

    model_call = F.inline(let(formula.calls_with_sql("text"), canonicalize_single_call))
    readable = queries.dropna(subset="sql_text")
    query_canon = make_struct(query_canon=sql_text.canonical("sql_text"))
    canonical_queries = with_struct_fields(
        repartition_if_small(readable), query_canon
    ).select("query_path", "query_canon")
    return (
        canonical_queries.join(match_queries(readable, files), "query_path")
        .join(filter_files_with_calls(files).select("path", model_call), "path")
        .select("query_path", "path", "call_idx", "model_canon", "query_canon")
        .withColumn("drifted", F.col("query_canon") != F.col("model_canon"))
    )


def patch_models(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Return the patched model text for each drifted query, including superseded and unsafe ones."""
    pairs = with_texts(
        filter_drifted_links(link_queries(queries, files)), queries, files
    )
    return _with_patch(pairs).select(
        "query_path",
        "path",
        F.when(F.col("fenced"), "fenced").otherwise("inline").alias("style"),
        F.col("patched").alias("new_text"),
        "safe",
    )


def canonicalize_queries(queries: DataFrame) -> DataFrame:
    """Return the canonical SQL of each query file."""
    canon_sql = sql_text.canonical("sql_text").alias("canon_sql")
    return repartition_if_small(queries).select("query_path", canon_sql)


def encode_queries(queries: DataFrame) -> DataFrame:
    """Encode each query file as a model string expression, in both inline and fenced styles."""
    bodies = repartition_if_small(queries).withColumn(
        "body", formula.string_body("sql_text")
    )
    return bodies.select(
        "query_path",
        formula.inline_string("body").alias("inline_expr"),
        formula.fenced_string("body").alias("fenced_expr"),
    )


def _with_patch(pairs: DataFrame) -> DataFrame:
    """Add ``patched`` (the model text with only the call's SQL replaced), ``fenced`` and ``safe``.

    Encoding re-indents lines, even inside SQL literals. A patch is safe only if it round-trips to
    the same canonical SQL.
    """
    is_fenced, call = F.col("fenced"), F.col("call")
    argument = F.when(
        is_fenced, F.concat(F.lit("\n"), formula.fenced_string("body"))
    ).otherwise(F.concat(F.lit(" "), formula.inline_string("body")))
    position = formula.argument_position("text", call.call_idx, call.offset)
    return (
        pairs.withColumns(
            {
                "fenced": formula.is_fenced("text"),
                "body": formula.string_body("sql_text", "call.placeholders"),
            }
        )
        .withColumn("argument", argument)
        .withColumn("read_back", formula.decode("argument").sql_text)
        .withColumns(
            {
                "patched": F.overlay("text", "argument", position, call.arg_len),
                "safe": sql_text.canonical_digest("read_back") == F.col("query_form"),
            }
        )
    )
