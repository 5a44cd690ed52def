"""Match each query file to its model file.

A model file is indexed by its lookup keys (``handle``): its export file name and its aliases. The
files under a folder are reduced to the best one per key before queries are joined, so matching
never builds query-candidate pairs and never shuffles file text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small
from sqlinlay.distributed.skew import salted_join
from sqlinlay.functions import formula, names, paths, sql_text
from sqlinlay.functions.text import built_once, let, make_struct
from sqlinlay.operators import layout
from sqlinlay.operators.calls import filter_files_with_calls
from sqlinlay.sources.scratch import materialize


def is_direct_child() -> Column:
    """Return whether a query file is directly in the ``queries`` folder of its ``report_dir``."""
    return F.col("query_path") == paths.query_path_in("report_dir", "query_file")


def with_has_model(df: DataFrame, model_dirs: DataFrame, *, by: str) -> DataFrame:
    """Add ``has_model``: whether each row's ``report_dir`` is in ``model_dirs``."""
    flagged_dirs = model_dirs.withColumn("has_model", F.lit(True))
    return salted_join(df, flagged_dirs, ["report_dir"], "left", by=by).fillna(
        {"has_model": False}
    )


def flag_syncable_queries(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Flag each query file as ``syncable`` if it meets both conditions, ``direct`` and ``has_model``."""
    return with_has_model(queries, layout.model_dirs(files), by="query_path").select(
        "query_path",
        "report_dir",
        is_direct_child().alias("direct"),
        "has_model",
        (is_direct_child() & F.col("has_model")).alias("syncable"),
    )


def get_model_aliases(files: DataFrame) -> DataFrame:
    """Return ``(path, alias)`` for every alias of each model file that contains a call."""
    aliases = F.explode(names.aliases("path", "text"))
    return filter_files_with_calls(files).select("path", aliases.alias("alias"))


def lookup_keys() -> Column:
    """Return a query file's model lookup keys in priority order: its name, then its normalized name."""
    return F.array("query_file", names.query_key("query_file"))


def build_model_index(files: DataFrame, model_dirs: DataFrame) -> DataFrame:
    """Build one row per ``report_dir`` and ``handle``, summarizing the matching files under that folder.

    ``path`` is the first matching file, and ``model`` holds that file's number of calls with SQL and
    the digest of the first one; calls are parsed only if that column is used. ``n_files`` excludes a
    file from the count for its name if the normalized name is also one of its aliases, so the counts
    for a query's two lookup keys add up to its number of distinct candidates.
    """
    model_metadata = filter_files_with_calls(files).select(
        "path",
        names.query_file_name("path").alias("name"),
        names.aliases("path", "text").alias("aliases"),
        _describe_model().alias("model"),
    )
    counted_as_alias = (F.col("handle") == F.col("name")) & F.array_contains(
        "aliases", names.query_key("name")
    )
    return (
        layout.with_ancestor_folders(model_metadata, model_dirs, listing=files)
        .withColumn("report_dir", F.explode("above"))
        .withColumn("handle", F.explode(F.array_append("aliases", F.col("name"))))
        .groupBy("report_dir", "handle")
        .agg(
            paths.min_path("path").alias("path"),
            F.min_by("model", paths.components("path")).alias("model"),
            F.count_if(~counted_as_alias).alias("n_files"),
        )
    )


def with_model_match(queries: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``path``, ``model`` (if indexed), ``match_kind`` and ``n_candidates`` from ``index``.

    ``index`` comes from :func:`build_model_index`. An exact name match takes precedence over an
    alias. ``path`` is null for a file that is unmatched or not syncable. ``queries`` is shuffled
    with all its columns, so it should not include file text.
    """
    lookups = queries.select("*", F.posexplode(lookup_keys()).alias("choice", "handle"))
    joined = salted_join(
        lookups, index, ["report_dir", "handle"], "left", by="query_path", ways=2
    )
    model_columns = index.drop("report_dir", "handle", "n_files").columns
    candidate = F.when(
        F.col("path").isNotNull() & is_direct_child(),
        F.struct("choice", *model_columns),
    )
    matched = joined.groupBy(queries.columns).agg(
        F.min(candidate).alias("best"),
        F.zeroifnull(F.sum("n_files")).alias("n_candidates"),
    )
    match_kind = (
        F.when(F.col("best.choice") == 0, "name").otherwise("alias").alias("match_kind")
    )
    return matched.select(*queries.columns, "best.*", match_kind, "n_candidates").drop(
        "choice"
    )


def match_queries(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Return the matching model file for each syncable query file, dropping unmatched ones."""
    query_locations = queries.select("query_path", "report_dir", "query_file")
    matched = with_model_match(
        query_locations,
        build_model_index(files, layout.model_dirs(files)).drop("model"),
    )
    return matched.filter(F.col("path").isNotNull()).select(
        "query_path", "path", "match_kind", "n_candidates"
    )


def link_queries(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Run :func:`link_to_index` against the models in ``files`` and materialize the result for reuse."""
    model_dirs = layout.model_dirs(files)
    return materialize(
        link_to_index(queries, build_model_index(files, model_dirs), model_dirs)
    )


def link_to_index(
    queries: DataFrame, index: DataFrame, model_dirs: DataFrame
) -> DataFrame:
    """Build the link table: one narrow row per query file, with the columns that determine its sync status.

    ``query_form`` and ``model_form`` are digests of canonical SQL. ``query_form`` is null for an
    unreadable file. ``path``, ``n_calls`` and ``model_form`` are null if it is unreadable or unmatched.
    """
    query_digests = repartition_if_small(queries).select(
        "query_path",
        "report",
        "report_dir",
        "query_file",
        F.inline(
            F.array(make_struct(query_form=sql_text.canonical_digest("sql_text")))
        ),
    )
    matched = with_model_match(
        with_has_model(query_digests, model_dirs, by="query_path"), index
    )
    is_readable = F.col("query_form").isNotNull()
    return matched.select(
        "query_path",
        "report",
        "report_dir",
        (is_direct_child() & F.col("has_model")).alias("syncable"),
        "query_form",
        F.when(is_readable, F.col("path")).alias("path"),
        F.when(is_readable, F.col("model.n_calls")).alias("n_calls"),
        F.when(is_readable, F.col("model.form")).alias("model_form"),
    )


@built_once
def _describe_model() -> Column:
    def summarize_calls(calls: Column) -> Column:
        return make_struct(
            n_calls=F.size(calls),
            form=sql_text.canonical_digest(F.get(calls, 0).sql_text),
        )

    return let(formula.calls_with_sql("text"), summarize_calls)
