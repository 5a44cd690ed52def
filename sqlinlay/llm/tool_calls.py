"""Format chats with tool calls as canonical JSON using only DataFrame operations.

Each message's calls are topologically sorted and validated within the row. Calls and results are
then linked by a hash join on the call ID, which does not shuffle message text, and each result is
moved directly after its call. Each conversation becomes one record unless it is too large for a
single task.

The data may be heavily skewed by conversation, turn or call ID, so joins on these keys are salted.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import with_struct_fields
from sqlinlay.distributed.skew import (
    SALT_MASK_COLUMN,
    join_salted_groups,
    aggregate_with_salts,
    salted_join,
)
from sqlinlay.distributed.timeline import before, with_running_aggregates
from sqlinlay.functions.text import let, make_struct
from sqlinlay.llm.json_schema import find_violations
from sqlinlay.sources.scratch import materialize

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_CALL_KEY = ["conv_id", "call_id"]
_TURN_KEY = ["conv_id", "turn"]


def format_chats(
    messages: DataFrame,
    schemas: Mapping[str, Mapping],
    *,
    turns_per_record: int = 50_000,
) -> DataFrame:
    """Format conversations as ``(conv_id, part, n_messages, n_calls, problems, json)`` records.

    ``messages`` has the columns ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (of type
    :data:`CALLS_TYPE`) and ``tool_call_id`` (set on tool results). ``schemas`` maps each tool name
    to the JSON Schema of its arguments. The output JSON is compact, with sorted keys and no null
    fields; arguments that are not valid JSON are kept as a string.

    Each conversation becomes one record with ``part`` 0, regardless of how its turns are numbered.
    Only conversations with more than ``turns_per_record`` distinct turns are split into parts of
    that size, numbered from 1.

    No messages are dropped. Validation errors are listed in ``problems``, usually as ``"<call id>:
    <description>"``. The first call with a given ID is linked to the first result with that ID;
    any other result keeps its original position.

    Duplicate rows count once. A message with a null ``conv_id`` or ``turn`` becomes a separate
    record with a null ``part``. If distinct messages share a turn, so do all but one of them. A
    null role is reported as a problem and a null text is omitted. Other columns are ignored, and
    empty input gives empty output.
    """
    raw_messages = messages
    messages = _mark_turn_owners(messages)
    placed_messages = messages.filter("is_placed")
    calls = materialize(
        with_struct_fields(
            placed_messages.select("conv_id", "turn", "calls"),
            _sort_topologically(F.col("calls")),
        )
        .select("conv_id", "turn", F.posexplode("ordered").alias("rank", "call"))
        .select(
            "conv_id",
            F.col("call.id").alias("call_id"),
            "turn",
            "rank",
            "call.depends_on",
        )
        .distinct()
    )
    links = materialize(_links(calls, placed_messages))

    serialised = _serialise_messages(messages, schemas)
    is_result = F.col("is_placed") & F.col("call_id").isNotNull()
    entry_dfs = [
        serialised.filter(~is_result),
        _move_results_after_calls(serialised.filter(is_result), links),
        _find_link_problems(calls, links).withColumn("is_placed", F.lit(True)),
    ]
    entries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entry_dfs
    )

    entries = _assign_parts(
        entries, raw_messages.select(_TURN_KEY).dropna(), turns_per_record
    )
    part = F.when(F.col("is_placed"), F.zeroifnull("part"))
    entry = F.when(
        F.col("json").isNotNull(), F.struct("turn", "rank", "json", "n_calls")
    )
    standalone_key = F.when(~F.col("is_placed"), F.col("digest"))
    records = entries.groupBy("conv_id", part.alias("part"), standalone_key).agg(
        F.sort_array(F.collect_set(entry)).alias("entries"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
    )
    return records.select(
        "conv_id",
        "part",
        F.size("entries").alias("n_messages"),
        F.aggregate("entries.n_calls", F.lit(0), lambda total, n: total + n).alias(
            "n_calls"
        ),
        "problems",
        F.format_string('{"messages":[%s]}', F.array_join("entries.json", ",")).alias(
            "json"
        ),
    )


def _mark_turn_owners(messages: DataFrame) -> DataFrame:
    """Flag one distinct message per turn as ``is_placed``, which bounds the size of a record."""
    df = messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.coalesce(F.array_compact("tool_calls"), F.array()).alias("calls"),
        F.col("tool_call_id").alias("call_id"),
    )
    df = df.withColumn("digest", F.unhex(F.md5(F.to_json(F.struct("*")))))
    digest_aggs = {"holder": F.min("digest"), "rival": F.max("digest")}
    turn_digests = aggregate_with_salts(
        df.dropna(subset=_TURN_KEY), _TURN_KEY, by="digest", **digest_aggs
    )
    conflicts = materialize(turn_digests.filter("holder != rival").drop("rival"))
    is_turn_owner = F.col("digest") == F.coalesce("holder", "digest")
    is_placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull() & is_turn_owner
    return join_salted_groups(df, conflicts, _TURN_KEY, by="digest").withColumn(
        "is_placed", is_placed
    )


def _assign_parts(df: DataFrame, turns: DataFrame, turns_per_record: int) -> DataFrame:
    """Add a ``part`` number to the turns of oversized conversations; it is null for the rest."""
    turn_counts = aggregate_with_salts(
        turns.distinct(), ["conv_id"], by="turn", n=F.count("*")
    )
    oversized = materialize(turn_counts.filter(F.col("n") > turns_per_record))
    if oversized.isEmpty():
        return df.withColumn("part", F.lit(None).cast("long"))
    turns_to_split = join_salted_groups(
        turns.distinct(), oversized, ["conv_id"], by="turn"
    ).dropna(subset="n")
    numbered_turns = with_running_aggregates(
        turns_to_split, ["conv_id"], ["turn"], n_earlier=before(F.sum, F.lit(1))
    )
    part = F.floor(F.zeroifnull("n_earlier") / turns_per_record) + 1
    parts = numbered_turns.select(*_TURN_KEY, part.alias("part"))
    return salted_join(df, parts, _TURN_KEY, "left", by="digest")


def _sort_topologically(calls: Column) -> Column:
    """Sort calls with Kahn's algorithm, level by level, keeping input order within each level.

    Calls that are part of a cycle or depend on one come last. A pending call tracks only its
    unresolved dependencies, so each level takes one step per unresolved dependency.
    """

    def get_calls(indices: Column) -> Column:
        return F.transform(indices, lambda index: F.get(calls, index))

    def process_level(state: Column, _: Column) -> Column:
        def advance_state(ready: Column, blocked: Column) -> Column:
            # A duplicated ID is resolved only once every call with that ID has been emitted.
            resolved_ids = F.array_except(
                get_calls(ready)["id"], get_calls(blocked["place"])["id"]
            )
            waiting = let(
                resolved_ids,
                lambda ids: F.transform(blocked, lambda x: remove_deps(x, ids)),
            )
            return make_struct(done=F.concat(state["done"], ready), waiting=waiting)

        def remove_deps(node: Column, ids: Column) -> Column:
            updated = make_struct(
                place=node["place"], needs=F.array_except(node["needs"], ids)
            )
            return F.when(F.arrays_overlap(node["needs"], ids), updated).otherwise(node)

        ready = F.filter(state["waiting"], lambda x: F.size(x["needs"]) == 0)["place"]
        blocked = F.filter(state["waiting"], lambda x: F.size(x["needs"]) > 0)
        next_state = let(
            ready,
            lambda ready: let(blocked, lambda blocked: advance_state(ready, blocked)),
        )
        return F.when(F.size(state["waiting"]) == 0, state).otherwise(next_state)

    def build_nodes(ids: Column) -> Column:
        def build_node(call: Column, index: Column) -> Column:
            local_deps = F.filter(
                call["depends_on"], lambda dep_id: F.array_contains(ids, dep_id)
            )
            return make_struct(place=index, needs=F.coalesce(local_deps, F.array()))

        return F.transform(calls, build_node)

    def finish(state: Column) -> Column:
        unresolved = state["waiting"]["place"]
        return make_struct(
            ordered=get_calls(F.concat(state["done"], unresolved)),
            stuck=get_calls(unresolved)["id"],
        )

    initial_state = make_struct(
        done=F.array().cast("array<int>"), waiting=let(calls["id"], build_nodes)
    )
    return F.aggregate(calls, initial_state, process_level, finish)


def _serialise_messages(
    messages: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Serialise each message to JSON and list the problems found by row-level validation."""

    def canonicalise_call(call: Column) -> Column:
        raw_arguments = call["arguments"]
        arguments = F.coalesce(
            F.try_parse_json(raw_arguments), raw_arguments.cast("variant")
        )
        return make_struct(arguments=arguments, id=call["id"], name=call["name"])

    def validate_call(call: Column) -> Column:
        def validate_arguments(arguments: Column) -> Column:
            errors = F.when(arguments.isNull(), F.lit(["arguments are not JSON"]))
            for tool, schema in schemas.items():
                errors = errors.when(
                    call["name"] == tool, find_violations(arguments, schema)
                )
            return errors.otherwise(F.lit(["unknown tool"]))

        errors = let(F.try_parse_json(call["arguments"]), validate_arguments)
        return F.transform(errors, lambda error: _format_problem(call["id"], error))

    message = make_struct(
        content="text",
        role="role",
        tool_call_id="call_id",
        tool_calls=F.when(
            F.size("ordered") > 0, F.transform("ordered", canonicalise_call)
        ),
    )
    message_problems = F.array(
        F.when(F.col("role").isNull(), "message without a role"),
        F.when(~F.col("is_placed"), "message without a turn of its own"),
    )
    problems = F.concat(
        F.array_compact(message_problems),
        F.flatten(F.transform("ordered", validate_call)),
        F.transform(
            "stuck",
            lambda call_id: _format_problem(call_id, F.lit("circular dependency")),
        ),
    )
    return with_struct_fields(messages, _sort_topologically(F.col("calls"))).select(
        *_CALL_KEY,
        "turn",
        F.lit(-1).alias("rank"),
        "is_placed",
        "digest",
        F.to_json(message, {"ignoreNullFields": "true"}).alias("json"),
        F.size("ordered").alias("n_calls"),
        problems.alias("problems"),
    )


def _links(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the position of the first call and the turn of the first result for each call ID.

    Each row also has the salt mask of the turns that call or depend on the ID, and a separate
    ``answer_salts`` mask for its results.
    """

    def aggregate_by_call_id(df: DataFrame, **aggs: Column) -> DataFrame:
        return aggregate_with_salts(
            df.dropna(subset="call_id"), _CALL_KEY, by="turn", **aggs
        )

    call_positions = calls.withColumn("call", F.struct("turn", "rank"))
    references = call_positions.unionByName(
        _explode_dependencies(calls), allowMissingColumns=True
    )
    first_calls = aggregate_by_call_id(references, call=F.min("call")).filter(
        F.col("call").isNotNull()
    )
    first_results = aggregate_by_call_id(messages, answer=F.min("turn"))
    first_results = first_results.withColumnRenamed(SALT_MASK_COLUMN, "answer_salts")
    return first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")


def _explode_dependencies(calls: DataFrame) -> DataFrame:
    """Return one row per dependency, where the call with ID ``needy`` depends on ``call_id``."""
    dependency_id = F.explode("depends_on").alias("call_id")
    return calls.select(*_TURN_KEY, F.col("call_id").alias("needy"), dependency_id)


def _move_results_after_calls(results: DataFrame, links: DataFrame) -> DataFrame:
    error = (
        F.when(F.col("call").isNull(), "result without a call")
        .when(F.col("turn") != F.col("answer"), "second result")
        .when(F.col("turn") == F.col("call.turn"), "result of its own call")
    )
    position_cols = {
        name: F.when(error.isNull(), F.col("call")[name]).otherwise(F.col(name))
        for name in ("turn", "rank")
    }
    problems = F.array_compact(
        F.array_append("problems", _format_problem(F.col("call_id"), error))
    )
    joined = join_salted_groups(
        results,
        links.withColumn(SALT_MASK_COLUMN, F.col("answer_salts")),
        _CALL_KEY,
        by="turn",
    )
    return joined.withColumns({**position_cols, "problems": problems}).select(
        results.columns
    )


def _find_link_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(conv_id, turn, problems)`` for invalid IDs, missing results and unmet dependencies."""
    error = (
        F.when(F.col("call_id").isNull(), "call without an identifier")
        .when(F.struct("turn", "rank") != F.col("call"), "identifier used again")
        .when(F.col("answer").isNull(), "no result")
    )
    call_problems = join_salted_groups(calls, links, _CALL_KEY, by="turn")
    call_problems = call_problems.select(
        "conv_id", "turn", _format_problem(F.col("call_id"), error)
    )
    error = F.when(F.col("call").isNull(), "depends on an unknown call").when(
        F.col("call.turn") > F.col("turn"), "depends on a later turn"
    )
    dep_problems = join_salted_groups(
        _explode_dependencies(calls), links, _CALL_KEY, by="turn"
    )
    dep_problems = dep_problems.select(
        "conv_id", "turn", _format_problem(F.col("needy"), error)
    )
    problems = (
        call_problems.union(dep_problems).toDF("conv_id", "turn", "problem").dropna()
    )
    return problems.select("conv_id", "turn", F.array("problem").alias("problems"))


def _format_problem(call_id: Column, error: Column) -> Column:
    return F.when(error.isNotNull(), F.concat_ws(": ", call_id, error))
