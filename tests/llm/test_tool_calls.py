"""Tests for formatting chats with tool calls against hand-written records. All turns are synthetic."""

import json
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sqlinlay.llm.json_schema import find_violations
from sqlinlay.llm.tool_calls import CALLS_TYPE, format_chats
from tests.support import assert_rows_equal, get_query_plan, settings

SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    f"tool_calls {CALLS_TYPE}, tool_call_id string"
)
TOOLS = {"echo": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def call(call_id, *depends_on, name="echo", arguments="{}"):
    return call_id, name, arguments, list(depends_on) or None


def make_tool_call_row(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def result(turn, call_id, conv_id=1):
    return conv_id, turn, "tool", f"turn {turn}", None, call_id


def run_format_chats(spark, rows, **options):
    messages_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS json", "2 AS rank"
    )
    return format_chats(messages_df, TOOLS, **options)


def test_links_results_orders_calls_and_emits_canonical_json(spark):
    arguments = '{ "z": [1.50, {"b": null, "a": "é\\n"}], "n": 1 }'
    rows = [
        (1, 0, "user", 'say "hi"', None, None),
        make_tool_call_row(1, call("b", "a"), call("a", arguments=arguments)),
        result(2, "b"),
        (1, 3, "assistant", "", [], None),
        result(4, "a"),
    ]
    records_df = run_format_chats(spark, rows * 2)
    expected_json = (
        '{"messages":[{"content":"say \\"hi\\"","role":"user"},{"role":"assistant","tool_calls":['
        '{"arguments":{"n":1,"z":[1.5,{"a":"é\\n","b":null}]},"id":"a","name":"echo"},'
        '{"arguments":{},"id":"b","name":"echo"}]},'
        '{"content":"turn 4","role":"tool","tool_call_id":"a"},'
        '{"content":"turn 2","role":"tool","tool_call_id":"b"},{"content":"","role":"assistant"}]}'
    )
    assert [tuple(row) for row in records_df.collect()] == [
        (1, 0, 5, 2, [], expected_json)
    ]
    assert not any(
        node in get_query_plan(records_df) for node in ("Python", "Arrow", "Cartesian")
    )


def test_sorts_random_dependencies_topologically(spark):
    rng, rows, dependencies = random.Random(1), [], {}
    for conv_id in range(30):
        call_ids = [f"c{n}" for n in range(rng.randint(1, 12))]
        dependencies[conv_id] = {
            x: rng.sample(call_ids[:n], min(n, 2)) for n, x in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        rows.append(
            make_tool_call_row(
                0,
                *(call(x, *dependencies[conv_id][x]) for x in call_ids),
                conv_id=conv_id,
            )
        )
        rows += [
            result(turn, call_id, conv_id) for turn, call_id in enumerate(call_ids, 1)
        ]
    records = run_format_chats(spark, rows).collect()
    assert len(records) == len(dependencies)
    for record in records:
        assistant_message, *results = json.loads(record.json)["messages"]
        call_order = [tool_call["id"] for tool_call in assistant_message["tool_calls"]]
        assert (
            call_order == [message["tool_call_id"] for message in results]
            and not record.problems
        )
        for call_id, depends_on in dependencies[record.conv_id].items():
            assert set(depends_on) <= set(call_order[: call_order.index(call_id)])


def test_reports_all_validation_errors_without_dropping_messages(spark):
    invalid_calls = [
        call("x", "y"),
        call("y", "x", "late", "ghost"),
        call("bad", arguments='{"n": 1.5}'),
        call("cut", arguments='{"n":'),
        call(None, name="other"),
    ]
    result_rows = [
        result(turn, call_id)
        for turn, call_id in enumerate(["x", "y", "bad", "x", "stray"], 1)
    ]
    rows = [
        make_tool_call_row(0, *invalid_calls, None),
        *result_rows,
        make_tool_call_row(6, call("late"), call("x")),
        result(7, "late"),
    ]
    record = run_format_chats(spark, rows).first()
    assert (record.n_messages, record.n_calls) == (len(rows), 7)
    assert record.problems == [
        "bad: $.n type",
        "call without an identifier",
        "cut: arguments are not JSON",
        "cut: no result",
        "stray: result without a call",
        "unknown tool",
        "x: circular dependency",
        "x: identifier used again",
        "x: second result",
        "y: circular dependency",
        "y: depends on a later turn",
        "y: depends on an unknown call",
    ]


def test_splits_long_chats_and_isolates_invalid_rows(spark):
    rows = [
        (1, turn, "user", "x" * (10**6 if turn == 3 else 1), None, None)
        for turn in range(25)
    ]
    rows += [(2, 0, "user", text, None, None) for text in ("one", "other")]
    rows += [(None, 0, "user", "lost", None, None), (3, None, None, None, None, None)]
    turn_error = "message without a turn of its own"
    records_df = run_format_chats(spark, rows, turns_per_record=10)
    assert_rows_equal(
        records_df.select(
            "conv_id", "part", "n_messages", F.array_join("problems", ",")
        ),
        [
            *[(1, 1, 10, ""), (1, 2, 10, ""), (1, 3, 5, ""), (2, 0, 1, "")],
            *[(2, None, 1, turn_error), (None, None, 1, turn_error)],
            (3, None, 1, f"message without a role,{turn_error}"),
        ],
    )
    assert run_format_chats(spark, []).isEmpty()


def test_sparse_turn_numbers_do_not_split_chat(spark):
    rows = [(1, turn * 1000, "user", "x", None, None) for turn in range(-5, 600)]
    assert_rows_equal(
        run_format_chats(spark, rows).select("conv_id", "part", "n_messages"),
        [(1, 0, 605)],
    )


def test_sorts_long_dependency_chain_within_time_limit(spark):
    chain = [call(f"c{n}", f"c{n - 1}") for n in range(999, 0, -1)] + [call("c0")]
    records_df = run_format_chats(spark, [make_tool_call_row(0, *chain)])
    start_time = time.monotonic()
    [message] = json.loads(records_df.collect()[0].json)["messages"]
    assert time.monotonic() - start_time < 15
    assert [tool_call["id"] for tool_call in message["tool_calls"]] == [
        f"c{n}" for n in range(1000)
    ]


def test_uses_salted_joins_for_skewed_turns_and_call_ids(spark):
    n = 300
    rows = [
        make_tool_call_row(2 * k, call("same"), call(f"own {k}", "same", "own 0"))
        for k in range(1, n)
    ]
    rows += [make_tool_call_row(0, call("same"), call("own 0"))]
    rows += [result(2 * k + 1, "same") for k in range(n)]
    rows += [(2, 0, "user", f"claim {k}", None, None) for k in range(n)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        records_df = run_format_chats(spark, rows, turns_per_record=1)
        joins = [
            line
            for line in get_query_plan(records_df).splitlines()
            if "LeftOuter" in line
        ]
        records = records_df.collect()
    assert joins and all("_salt" in line for line in joins)
    assert sum(record.n_messages for record in records) == len(rows)
    problem_counts = Counter(
        problem.split(": ")[-1] for record in records for problem in record.problems
    )
    assert problem_counts == {
        "identifier used again": n - 1,
        "second result": n - 1,
        "no result": n,
        "message without a turn of its own": n - 1,
    }


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["id"],
        "additionalProperties": False,
        "properties": {
            "id": {"type": ["string", "null"], "pattern": "^a", "maxLength": 3},
            "mode": {"enum": ["on", 1]},
            "sizes": {
                "type": "array",
                "minItems": 1,
                "items": {"type": "integer", "minimum": 0},
            },
            "tags": {"additionalProperties": {"type": "boolean"}},
        },
    }
    cases = {
        '{"id": null, "mode": 1.0, "sizes": [2.0], "tags": {"x": true}}': "",
        '{"id": "long", "mode": "1"}': "$.id pattern,$.id maxLength,$.mode enum",
        '{"id": 5, "sizes": [-1, "2", null]}': "$.id type,$.sizes[*] minimum,$.sizes[*] type",
        '{"sizes": [], "tags": {"x": 0}}': "$ required id,$.sizes minItems,$.tags.* type",
        '{"id": "a", "sizes": null, "x": 1}': "$ additionalProperties,$.sizes type",
        "[]": "$ type",
    }
    json_df = spark.createDataFrame([(text,) for text in cases], "text string")
    violations = F.array_join(find_violations(F.parse_json("text"), schema), ",")
    assert_rows_equal(json_df.select("text", violations), cases.items())
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("text"), {"oneOf": []})
