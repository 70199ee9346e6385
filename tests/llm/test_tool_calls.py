"""Tests for linking, ordering and validating tool calls. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit

from jobloom.llm import json_values
from jobloom.llm.tool_calls import (
    TOOL_CALLS_TYPE,
    format_chats,
    link_tool_calls,
    build_transcripts,
)
from tests.llm.support import frame

MESSAGES_SCHEMA = f"conv_id bigint, turn int, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer", "minimum": 0}},
        "additionalProperties": False,
    }
}


def call(call_id, *depends_on, name="add", arguments='{"n": 1}') -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_message(conv_id, turn, *calls) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_result_message(conv_id, turn, call_id) -> tuple:
    return conv_id, turn, "tool", f"of {call_id}", None, call_id


def make_text_message(conv_id, turn, text, role="user") -> tuple:
    return conv_id, turn, role, text, None, None


def collect_transcripts(spark, rows: list[tuple], **options) -> list:
    """Collect transcripts, asserting that task-local and distributed joins give the same result."""
    conflicting_columns = dict.fromkeys(
        ["chat", "count", "key", "part", "json"], lit(7)
    )
    messages = frame(spark, rows, MESSAGES_SCHEMA).withColumns(conflicting_columns)
    distributed_df = format_chats(link_tool_calls(messages, TOOLS), **options)
    result = build_transcripts(messages, TOOLS, **options).orderBy("conv_id", "part")
    assert result.dtypes == distributed_df.dtypes
    assert (parts := result.collect()) == distributed_df.orderBy(
        "conv_id", "part"
    ).collect()
    return parts


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    rows = [
        make_tool_result_message(1, 0, "b"),
        make_text_message(1, 1, 'Hyvä "päivä"\n'),
        make_tool_call_message(
            1,
            2,
            call("b", "a", arguments=' { "n" : 2.0e1 } '),
            call("a", arguments=None),
        ),
        make_text_message(1, 3, "Done", "assistant"),
        make_tool_result_message(1, 4, "a"),
    ]
    (chat,) = collect_transcripts(spark, rows + rows)
    assert (chat.n_messages, chat.n_calls, chat.problems, chat.valid) == (
        5,
        2,
        [],
        True,
    )
    assert chat.json == (
        r'{"messages":[{"content":"Hyvä \"päivä\"\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{},"id":"a","name":"add"},'
        '{"arguments":{"n":20},"depends_on":["a"],"id":"b","name":"add"}]},'
        '{"content":"of a","role":"tool","tool_call_id":"a"},'
        '{"content":"of b","role":"tool","tool_call_id":"b"},'
        '{"content":"Done","role":"assistant"}]}'
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = {
        1: ([call("a", name="guess")], ["unknown_tool: a"]),
        2: ([call("a", arguments='{"n": 1,}')], ["bad_json: a"]),
        3: ([call("a", arguments='{"n": -1}')], ["bad_arguments: a $.n minimum"]),
        4: ([call("a", "b"), call("b", "a")], ["cycle: a", "cycle: b", "no_result: b"]),
        5: ([call("a", "z", None)], ["unmet_dependency: z"]),
        6: ([call("a"), call("a"), None], ["repeated_call: a"]),
        7: ([call(None)], ["missing_id: add", "orphan_result: a"]),
        8: ([call("a")], ["repeated_result: a"]),
        9: ([call("a", "late")], ["unmet_dependency: late", "no_result: late"]),
        None: ([call("a")], []),
    }
    rows = [
        m
        for n, (calls, _) in cases.items()
        for m in (
            make_tool_call_message(n, 1, *calls),
            make_tool_result_message(n, 2, "a"),
        )
    ]
    rows += [
        make_tool_result_message(8, 3, "a"),
        make_tool_call_message(9, 3, call("late", "a")),
        make_text_message(None, None, None, None),
    ]
    rows += [
        make_text_message(None, 1, ""),
        make_text_message(None, 1, "long " * 1_000_000),
    ]
    chats = collect_transcripts(spark, rows)
    assert {chat.conv_id: chat.problems for chat in chats} == {
        n: p for n, (_, p) in cases.items()
    }
    assert sum(chat.n_messages for chat in chats) == len(rows)
    assert json.loads(chats[0].json)["messages"][0] == {"content": None, "role": None}
    assert all(
        chat.json == json_values.canonical(json.loads(chat.json)) for chat in chats
    )
    assert collect_transcripts(spark, rows[::-1]) == chats


def test_splits_long_conversation_into_parts(spark, as_on_a_cluster):
    result_turns = random.Random(1).sample(range(1000, 1500), 500)
    rows = [
        make_tool_call_message(1, n, call(f"c{n}", *[f"c{n - 1}"][:n]))
        for n in range(500)
    ]
    rows += [
        make_tool_result_message(1, turn, f"c{n}")
        for n, turn in enumerate(result_turns)
    ]
    parts = collect_transcripts(spark, rows, messages_per_part=64)
    contents = [
        m["content"] for part in parts for m in json.loads(part.json)["messages"]
    ]
    assert contents == [text for n in range(500) for text in (None, f"of c{n}")]
    assert len(parts) == 16 and all(part.valid for part in parts)


def test_random_malformed_chats_above_and_below_part_size(spark):
    rng, ids = random.Random(2), [None, "", *"abcdé"]

    def generate_message(conv_id) -> tuple:
        dependency_lists = [
            rng.sample(ids, rng.randint(0, 2)) for _ in range(rng.choice([0, 0, 1, 3]))
        ]
        calls = [call(rng.choice(ids), *depends_on) for depends_on in dependency_lists]
        tool_call_id = rng.choice(ids) if rng.random() < 0.5 else None
        return (
            conv_id,
            rng.choice([None, *range(6)]),
            "tool",
            rng.choice("xy"),
            calls,
            tool_call_id,
        )

    rows = [
        generate_message(n)
        for n in [None, *range(300)]
        for _ in range(rng.randint(1, 16))
    ]
    parts = collect_transcripts(spark, rows + rows[::9], messages_per_part=12)
    assert {part.part for part in parts} == {0, 1}
    assert (
        len({problem.partition(":")[0] for part in parts for problem in part.problems})
        == 7
    )


def test_empty_input_and_unsupported_schema_keyword(spark):
    assert collect_transcripts(spark, []) == []
    with pytest.raises(ValueError, match="multipleOf"):
        link_tool_calls(
            frame(spark, [], MESSAGES_SCHEMA), {"t": {"items": {"multipleOf": 2}}}
        )


@pytest.mark.parametrize(
    ("text", "spelling"),
    [
        ("[333333333.33333329, 1E30]", "[333333333.3333333,1e+30]"),
        ("[4.50, 2e-3, 1e-27]", "[4.5,0.002,1e-27]"),
        (
            "[-0.0, 1e20, 1e21, 1e-6, 1.5e-7]",
            "[0,100000000000000000000,1e+21,0.000001,1.5e-7]",
        ),
        (r'"€\u000F\u000a\/"', r'"€\u000f\n/"'),
        ('{"דּ": true, "😀": null, "1": {}}', '{"1":{},"😀":null,"דּ":true}'),
    ],
)
def test_canonical_json_serialization(text, spelling):
    assert json_values.canonical(json_values.parse(text)) == spelling


@pytest.mark.parametrize(
    "text", ["", "NaN", "1e999", '{"a":1,"a":2}', r'"\ud800"', "[" * 200 + "]" * 200]
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        (True, {"type": "integer", "enum": [1]}, ["$ type", "$ enum"]),
        (None, {"type": ["string", "null"], "minLength": 3}, []),
        ("ab", {"pattern": "^b", "maxLength": 2}, ["$ pattern"]),
        ([1, "x", 1], {"uniqueItems": True}, ["$ uniqueItems"]),
        ([1, "x", 1], {"items": {"const": 1}}, ["$[1] const"]),
        ({"b": 1}, {"required": ["a"]}, ["$.a required"]),
        ({"b": 1}, {"additionalProperties": False}, ["$.b not allowed"]),
        (
            2,
            {"oneOf": [{"type": "number"}, {"minimum": 2}], "anyOf": [False, {}]},
            ["$ oneOf"],
        ),
    ],
)
def test_schema_violations(value, schema, broken):
    assert list(json_values.iter_violations(value, schema)) == broken
