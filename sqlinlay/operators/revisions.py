"""Build query file history from a revision feed that may contain late or duplicate records.

Revisions are ordered by commit time, never by arrival time.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small
from sqlinlay.distributed.graphs import find_chain_roots
from sqlinlay.distributed.skew import (
    SALT_MASK_COLUMN,
    join_salted_groups,
    get_last_row_per_key,
    aggregate_with_salts,
    salted_join,
)
from sqlinlay.distributed.timeline import after, before, with_running_aggregates
from sqlinlay.functions import sql_text
from sqlinlay.functions.text import digest, make_struct
from sqlinlay.functions.times import timestamp_literal, period_index
from sqlinlay.operators.uploads import with_query_location
from sqlinlay.sources.scratch import materialize

REVISION_ORDER = ("committed_at", "revision_id")
SESSION_GAP = timedelta(minutes=30)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each query file."""
    return get_last_row_per_key(revisions, ["query_path"], REVISION_ORDER)


def apply_revisions(queries: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Apply upserts and deletes from :func:`get_latest_revisions`, recording the ``revision_id``."""
    upserts = with_query_location(latest_revisions.filter(~F.col("is_delete")))
    columns = ["query_path", "report", "report_dir", "query_file", "sql_text"]
    unchanged = queries.join(
        latest_revisions.select("query_path"), "query_path", "left_anti"
    )
    return upserts.select(*columns, "revision_id").union(
        unchanged.select(*columns, F.lit(None))
    )


def restore_queries(
    queries: DataFrame, revisions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of the query files at ``as_of`` (UTC)."""
    committed = revisions.filter(F.col("committed_at") <= timestamp_literal(as_of))
    return apply_revisions(queries, get_latest_revisions(committed))


def query_history(revisions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per change to a file's text, with its validity period.

    ``revisions`` must be deduplicated.
    """
    state = make_struct(
        deleted="is_delete", text=F.when(~F.col("is_delete"), digest("sql_text"))
    )
    states = materialize(
        revisions.select("query_path", *REVISION_ORDER, state.alias("state"))
    )
    changes = _with_previous_state(states).filter(
        ~F.col("state").eqNullSafe(F.col("previous.state"))
    )
    periods = with_running_aggregates(
        changes.drop("previous"),
        ["query_path"],
        REVISION_ORDER,
        n_earlier=before(F.sum, (~F.col("state.deleted")).cast("long")),
        valid_to=after(F.min, F.col("committed_at")),
    )
    return (
        periods.filter(~F.col("state.deleted"))
        .join(revisions.select("revision_id", "sql_text"), "revision_id")
        .select(
            "query_path",
            (F.zeroifnull("n_earlier") + 1).cast("int").alias("version"),
            "revision_id",
            "sql_text",
            F.col("committed_at").alias("valid_from"),
            "valid_to",
        )
    )


def classify_revisions(revisions: DataFrame, queries: DataFrame) -> DataFrame:
    """Classify each revision by whether it adds, deletes, changes or only reformats its file."""
    state = make_struct(
        deleted="is_delete",
        text=digest("sql_text"),
        form=sql_text.canonical_digest("sql_text"),
    ).alias("state")
    revised_paths = revisions.select("query_path").distinct()
    # Treat the stored file as a baseline revision. Its ID and timestamp are null, so it sorts first.
    baseline = queries.join(revised_paths, "query_path", "left_semi").withColumn(
        "is_delete", F.lit(False)
    )
    states = (
        repartition_if_small(revisions)
        .select("query_path", *REVISION_ORDER, state)
        .distinct()
        .unionByName(baseline.select("query_path", state), allowMissingColumns=True)
    )
    old, new = F.col("previous.state"), F.col("state")
    change_type = (
        F.when(new.deleted, "deleted")
        .when(old.isNull() | old.deleted, "added")
        .when(old.text.isNull() | new.text.isNull(), "unreadable")
        .when(old.text == new.text, "identical")
        .when(old.form == new.form, "layout")
        .otherwise("change")
    )
    return (
        _with_previous_state(materialize(states))
        .dropna(subset="revision_id")
        .select(
            "revision_id",
            "query_path",
            F.col("previous.revision_id").alias("previous_id"),
            change_type.alias("kind"),
        )
    )


def trace_revision_origins(revisions: DataFrame) -> DataFrame:
    """Trace each revision's lineage to its root ancestor, through edits, renames and copies.

    ``complete`` is false if an ancestor is missing from the feed or the parents form a cycle. Every
    table here has one row per revision, so broadcast joins are avoided regardless of size on disk.
    """
    nodes = materialize(
        revisions.select("revision_id", "parent_id", "query_path").distinct()
    )
    parent_lookup = nodes.select(
        F.col("revision_id").alias("parent_id"), F.lit(True).alias("has_parent")
    )
    linked = salted_join(
        nodes, parent_lookup.hint("merge"), ["parent_id"], "left", by="revision_id"
    )
    parent_edges = (
        linked.filter("has_parent")
        .select("revision_id", "parent_id")
        .toDF("node", "target")
    )
    roots = find_chain_roots(parent_edges).toDF("revision_id", "end", "steps")
    lineage = linked.join(roots.hint("merge"), "revision_id", "left").select(
        "revision_id",
        F.nvl2("has_parent", "end", "revision_id").alias("origin_id"),
        F.nvl2("has_parent", "steps", F.lit(0)).cast("int").alias("depth"),
    )
    origins = nodes.select(
        "revision_id", "query_path", F.col("parent_id").isNull()
    ).hint("merge")
    return (
        lineage.join(
            origins.toDF("origin_id", "origin_path", "complete"), "origin_id", "left"
        )
        .select("revision_id", "origin_id", "origin_path", "depth", "complete")
        .fillna({"complete": False})
    )


def sessionize_edits(revisions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group commits into sessions per author and report, split on inactivity longer than ``gap``.

    Commits in the same time bucket of length ``gap`` always share a session, so the window that
    detects inactivity processes one row per bucket, regardless of an author's commit volume.
    ``revisions`` must be deduplicated.
    """
    keys = ["author_id", "report"]
    bucket_keys = [*keys, "slice"]
    authored = revisions.dropna(subset="author_id")
    bucketed = authored.withColumn("slice", period_index("committed_at", gap))
    time_bounds = {"earliest": F.min("committed_at"), "latest": F.max("committed_at")}
    window = Window.partitionBy(*keys).orderBy("slice")
    is_same_session = F.col("earliest") - F.lag("latest").over(window) <= F.lit(gap)
    sessions = (
        aggregate_with_salts(bucketed, bucket_keys, by="revision_id", **time_bounds)
        .withColumn(
            "opening", F.when(is_same_session, None).otherwise(F.col("earliest"))
        )
        .select(
            *bucket_keys,
            SALT_MASK_COLUMN,
            F.max("opening").over(window).alias("first_at")
        )
    )
    return (
        join_salted_groups(bucketed, sessions, bucket_keys, by="revision_id")
        .groupBy(*keys, "first_at")
        .agg(
            F.max("committed_at").alias("last_at"),
            F.count("*").alias("n_revisions"),
            F.count_distinct("query_path").alias("n_files"),
        )
    )


def _with_previous_state(states: DataFrame) -> DataFrame:
    previous = before(F.max, F.struct(*REVISION_ORDER, "state"))
    return with_running_aggregates(
        states, ["query_path"], REVISION_ORDER, previous=previous
    )
