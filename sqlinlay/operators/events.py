"""Process report file save and delete events, which may arrive late or be duplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small
from sqlinlay.distributed.skew import get_last_row_per_key
from sqlinlay.distributed.timeline import before, as_of_join, with_running_aggregates
from sqlinlay.functions import formula, names, paths, sql_text
from sqlinlay.functions.text import make_struct
from sqlinlay.operators.calls import filter_files_with_calls
from sqlinlay.sources.scratch import materialize

EVENT_ORDER = ("event_at", "event_id")
RENAME_WINDOW = timedelta(hours=1)


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each path."""
    return get_last_row_per_key(events, ["path"], EVENT_ORDER)


def events_to_files(events: DataFrame) -> DataFrame:
    """Convert events to the report file schema, keeping ``event_id`` and ``is_delete``."""
    return events.select(
        "path",
        "report",
        F.lit(False).alias("is_dir"),
        F.when(~F.col("is_delete"), F.col("text")).alias("text"),
        F.col("event_at").alias("modified_at"),
        "event_id",
        "is_delete",
    )


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the catalog rows that were ``added``, ``removed`` or ``moved`` to another call."""

    def select_locations(catalog: DataFrame, alias: str) -> DataFrame:
        location = F.struct("path", "call_idx", "query_file")
        return catalog.select("root", "fingerprint", location.alias(alias))

    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("moved")
    )
    return (
        select_locations(old, "old")
        .join(select_locations(new, "new"), ["root", "fingerprint"], "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "root",
            "fingerprint",
            change.alias("change"),
            F.col("old.path").alias("old_path"),
            F.col("new.path").alias("new_path"),
            F.coalesce("new.query_file", "old.query_file").alias("query_file"),
        )
    )


def get_event_sql_states(events: DataFrame) -> DataFrame:
    """Return model file events with the text replaced by ``forms``, their canonical SQL digests."""
    model_events = repartition_if_small(events.filter(paths.has_model_suffix("path")))
    digests = F.coalesce(F.when(~F.col("is_delete"), _sql_digests()), F.array())
    return model_events.select(
        "path", *EVENT_ORDER, "author_id", digests.alias("forms")
    )


def get_stored_sql_states(files: DataFrame) -> DataFrame:
    """Return ``(path, forms)`` for the stored model files, before any event is applied."""
    return filter_files_with_calls(files).select("path", _sql_digests().alias("forms"))


def sql_changes(states: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Return the events that ``added``, ``removed`` or ``edited`` SQL, ignoring formatting changes.

    ``states`` must be deduplicated. ``initial_states`` holds each path's ``forms`` before any event.
    The result includes each event's ``forms`` and the ``old_forms`` that they replace.
    """
    timeline = with_running_aggregates(
        states.unionByName(initial_states, allowMissingColumns=True),
        ["path"],
        EVENT_ORDER,
        previous=before(F.max, F.struct(*EVENT_ORDER, "forms")),
    )
    old, new = F.col("old_forms"), F.col("forms")
    change = (
        F.when(F.size(old) == 0, "added")
        .when(F.size(new) == 0, "removed")
        .otherwise("edited")
    )
    return (
        timeline.withColumn("old_forms", F.coalesce("previous.forms", F.array()))
        .filter(F.col("event_id").isNotNull() & (old != new))
        .select(
            "event_id",
            "path",
            "event_at",
            "author_id",
            change.alias("change"),
            old,
            new,
        )
    )


def detect_renamed_models(events: DataFrame, files: DataFrame) -> DataFrame:
    """Detect renames by matching SQL removed from one model file and added to another in its report.

    The feed has no rename events, only deletes and saves, in either order. The save nearest in time
    is used if it is within :data:`RENAME_WINDOW`; ties go to the later save. The query file must then
    be renamed from ``old_query_file`` to ``new_query_file``, or sync may no longer find its model.
    """
    initial_states = get_stored_sql_states(
        files.join(events.select("path").distinct(), "path", "left_semi")
    )
    changes = sql_changes(
        materialize(get_event_sql_states(events).distinct()),
        materialize(initial_states),
    )
    changes = materialize(changes.withColumn("report", paths.report_name("path")))
    removals = changes.filter("change = 'removed'").withColumn(
        "forms", F.col("old_forms")
    )
    additions = changes.filter("change = 'added'").select(
        "report", "forms", F.struct(*EVENT_ORDER, "path").alias("arrival")
    )
    for direction, later in ("after", True), ("before", False):
        candidates = additions.withColumnRenamed("arrival", direction)
        join_keys = ["report", "forms"]
        removals = as_of_join(removals, candidates, join_keys, "event_at", later=later)

    def build_candidate(direction: str, preference: int) -> Column:
        gap = F.abs(F.col(direction)["event_at"] - F.col("event_at"))
        is_eligible = (gap <= F.lit(RENAME_WINDOW)) & (
            F.col(direction)["path"] != F.col("path")
        )
        return F.when(
            is_eligible,
            make_struct(gap=gap, preference=F.lit(preference), arrival=direction),
        )

    nearest_addition = F.least(
        build_candidate("after", 0), build_candidate("before", 1)
    )["arrival"]
    renames = removals.withColumn("arrival", nearest_addition).dropna(subset="arrival")
    return renames.select(
        "event_id",
        F.col("path").alias("old_path"),
        F.col("arrival.path").alias("new_path"),
        names.query_file_name("path").alias("old_query_file"),
        names.query_file_name("arrival.path").alias("new_query_file"),
    )


def _sql_digests() -> Column:
    calls = formula.calls_with_sql("text")
    return F.transform(calls, lambda call: sql_text.canonical_digest(call.sql_text))
