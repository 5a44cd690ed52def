"""Pre-sync review: line diffs, concurrent edit detection and three-way merges."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import with_struct_fields
from sqlinlay.distributed.skew import salted_join
from sqlinlay.functions import formula, sql_text
from sqlinlay.functions.alignment import align_indices
from sqlinlay.functions.text import count_where, let, make_struct, strip, stripped_lines
from sqlinlay.operators import sync
from sqlinlay.operators.events import get_latest_events
from sqlinlay.operators.matching import link_queries
from sqlinlay.operators.revisions import get_latest_revisions

CONFLICT_TEMPLATE = (
    "\n<<<<<<< query file\n%s\n||||||| last sync\n%s\n=======\n%s\n>>>>>>> model\n"
)


def diff_drifted_queries(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Compute a minimal diff from each drifted model's SQL to its query file.

    Lines are trimmed and empty lines are ignored. Each line of ``diff`` starts with ``=``
    (unchanged), ``-`` (removed) or ``+`` (added).
    """
    pairs = sync.with_texts(
        sync.filter_drifted_links(link_queries(queries, files)), queries, files
    )
    line_arrays = make_struct(
        old=stripped_lines("call.sql_text"), new=stripped_lines("sql_text")
    )
    aligned = with_struct_fields(pairs, line_arrays).withColumn(
        "in_new", align_indices("old", "new")
    )

    def prefix_lines(prefix: str, lines: Column) -> Column:
        return F.transform(lines, lambda line: F.concat(F.lit(prefix), line))

    def format_hunk(start: Column, end: Column) -> Column:
        return F.concat(
            prefix_lines("-", _slice_between("old", start.old, end.old)),
            prefix_lines("+", _slice_between("new", start.new, end.new)),
            prefix_lines("=", F.slice("old", end.old + 1, 1)),
        )

    n_common = count_where(F.col("in_new"), lambda index: index.isNotNull())
    return aligned.select(
        "query_path",
        "path",
        n_common.alias("n_common"),
        (F.size("old") - n_common).alias("n_removed"),
        (F.size("new") - n_common).alias("n_added"),
        F.array_join(
            F.flatten(_build_hunks("old", {"new": "in_new"}, format_hunk)), "\n"
        ).alias("diff"),
    )


def concurrent_edits(
    queries: DataFrame, files: DataFrame, events: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return comparable links with their ``state`` after later model saves and query revisions.

    The SQL stored in the model is the merge base. In the ``model_ahead`` and ``conflict`` states,
    a sync would overwrite an edit. ``saved_sql`` and ``revised_sql`` hold the newer SQL.
    """
    latest_saves = get_latest_events(events).select(
        "path",
        F.col("is_delete").alias("model_deleted"),
        formula.only_call("text").sql_text.alias("saved_sql"),
    )
    latest_revisions = get_latest_revisions(revisions).select(
        "query_path",
        F.col("is_delete").alias("query_deleted"),
        F.col("sql_text").alias("revised_sql"),
    )
    links = sync.filter_comparable_links(link_queries(queries, files))
    joined = salted_join(links, latest_saves, ["path"], "left", by="query_path", ways=2)
    current = with_struct_fields(
        joined.join(latest_revisions, "query_path", "left"),
        make_struct(
            model_now=F.nvl2(
                "model_deleted", sql_text.canonical_digest("saved_sql"), "model_form"
            ),
            query_now=F.nvl2(
                "query_deleted", sql_text.canonical_digest("revised_sql"), "query_form"
            ),
        ),
    )
    model = F.col("model_now")
    query = F.col("query_now")
    base = F.col("model_form")
    return current.withColumn(
        "state",
        F.when(F.col("model_deleted") | F.col("query_deleted"), "gone")
        .when(model.isNull() | query.isNull(), "unusable")
        .when(model == query, "in_step")
        .when(model == base, "query_ahead")
        .when(query == base, "model_ahead")
        .otherwise("conflict"),
    )


def merge_concurrent_edits(
    queries: DataFrame, files: DataFrame, events: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Apply :func:`three_way_merge` to each link whose query and model edits have diverged."""
    states = concurrent_edits(queries, files, events, revisions)
    pairs = sync.with_texts(states.filter(F.col("state") == "conflict"), queries, files)
    versions = pairs.select(
        "query_path",
        "path",
        F.col("call.sql_text").alias("base_sql"),
        F.coalesce("revised_sql", "sql_text").alias("query_sql"),
        F.col("saved_sql").alias("model_sql"),
    )
    return three_way_merge(versions).select(
        "query_path", "path", "status", "n_conflicts", "merged_sql"
    )


def three_way_merge(versions: DataFrame) -> DataFrame:
    """Merge ``query_sql`` and ``model_sql``, both edits of ``base_sql``, into ``merged_sql``.

    The SQL is compared token by token in canonical form, so reformatting never conflicts, and the
    result keeps the query file's formatting. If both sides changed the same region differently,
    the result contains conflict markers, counted in ``n_conflicts``, and ``status`` is ``conflict``.
    """
    sides = ("base", "query", "model")
    tokenized = with_struct_fields(
        versions,
        make_struct(
            **{s: sql_text.tokenize_with_whitespace(f"{s}_sql") for s in sides}
        ),
    )
    token_keys = make_struct(
        **{f"{side}_keys": F.transform(side, sql_text.canonical) for side in sides}
    )
    aligned = with_struct_fields(tokenized, token_keys).withColumns(
        {f"in_{side}": align_indices("base_keys", f"{side}_keys") for side in sides[1:]}
    )

    def merge_hunk(start: Column, end: Column) -> Column:
        base, query, model = (
            _slice_between(f"{side}_keys", start[side], end[side]) for side in sides
        )

        def get_text(side: str, with_anchor: bool = False) -> Column:
            return F.array_join(
                _slice_between(side, start[side], end[side] + int(with_anchor)), ""
            )

        # Take the anchor token from the selected side so that its leading whitespace matches.
        resolved = F.coalesce(
            F.when(
                (model == base) | (model == query), get_text("query", with_anchor=True)
            ),
            F.when(query == base, get_text("model", with_anchor=True)),
        )
        conflict_sections = (
            strip(get_text(side)) for side in ("query", "base", "model")
        )
        anchor = F.slice("query", end.query + 1, 1)
        conflict_text = F.concat_ws(
            "", F.format_string(CONFLICT_TEMPLATE, *conflict_sections), anchor
        )
        return make_struct(
            text=F.coalesce(resolved, conflict_text), conflicts=resolved.isNull()
        )

    merged = let(
        _build_hunks("base", {"query": "in_query", "model": "in_model"}, merge_hunk),
        lambda hunks: make_struct(
            n_conflicts=count_where(hunks, lambda hunk: hunk.conflicts),
            merged_sql=F.concat(strip(F.array_join(hunks.text, "")), F.lit("\n")),
        ),
    )
    status = F.when(F.col("n_conflicts") == 0, "merged").otherwise("conflict")
    return with_struct_fields(aligned, merged).select(
        *versions.columns, status.alias("status"), "n_conflicts", "merged_sql"
    )


def _build_hunks(
    base_col: str,
    alignments: dict[str, str],
    hunk_fn: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``hunk_fn`` to each pair of consecutive anchors, the elements common to all arrays.

    ``alignments`` maps each other array column to the column holding its :func:`align_indices`
    result against ``base_col``. An anchor is a struct of its index in every array. Sentinel anchors
    are added before the start and after the end.
    """
    array_cols = [base_col, *alignments]
    positions = F.transform(
        base_col,
        lambda _, i: make_struct(
            **{base_col: i},
            **{name: F.get(indices, i) for name, indices in alignments.items()},
        ),
    )
    anchors = F.filter(
        positions, lambda p: reduce(and_, (p[name].isNotNull() for name in alignments))
    )
    start_sentinel = F.array(make_struct(**{name: F.lit(-1) for name in array_cols}))
    end_sentinel = F.array(make_struct(**{name: F.size(name) for name in array_cols}))
    return let(
        anchors,
        lambda xs: F.zip_with(
            F.concat(start_sentinel, xs), F.concat(xs, end_sentinel), hunk_fn
        ),
    )


def _slice_between(array_col: str, start: Column, end: Column) -> Column:
    return F.slice(array_col, start + 2, end - start - 1)
