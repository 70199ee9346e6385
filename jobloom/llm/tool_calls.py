"""Convert chat logs with tool calls into validated, ordered transcripts in canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may contain ``tool_calls``, each with
an ``id``, a ``name``, JSON-encoded ``arguments`` and a ``depends_on`` list of call ids. Or it may be
the result of the call referenced by its ``tool_call_id``. Call ids are scoped to a conversation.

No step collects more messages than fit in one output row. Conversations within that limit are
shuffled once and hash-joined inside a task. Longer ones use a distributed join and sort.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from jobloom.functions.basic import first_matching_condition, named_struct
from jobloom.functions.text import digest
from jobloom.llm import json_values
from jobloom.llm.blocks import map_rows
from jobloom.operators.ordering import with_running_totals
from jobloom.operators.shaping import union_by_name
from jobloom.operators.skew import salted_join
from jobloom.sources.scratch import materialize_as_parquet

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_PER_PART = 1024

_VALIDATED_SCHEMA = (
    "conv_id bigint, turn bigint, key binary, tool_call_id string, message string, "
    "call_ids array<string>, needed_ids array<string>, problems array<string>"
)
_TRANSCRIPTS_SCHEMA = (
    "conv_id bigint, part bigint, n_messages bigint, n_calls bigint, problems array<string>, "
    "valid boolean, json string"
)


def build_transcripts(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Return the same rows as ``format_chats(link_tool_calls(...))``, with less shuffling.

    Edge cases are handled identically. Only conversations with more than ``messages_per_part`` rows
    go through those two steps. Their ids are materialized as a table, which Spark broadcasts if it
    is small enough.
    """
    rows = _normalize_messages(messages)
    counts_df = rows.groupBy(_conversation_key()).count()
    long_ids_df = materialize_as_parquet(
        counts_df.filter(col("count") > messages_per_part), "long-chats"
    )
    long_df, short_df = (
        rows.join(long_ids_df, _conversation_key() == col("chat"), how)
        for how in ("semi", "anti")
    )
    long_transcripts_df = format_chats(
        link_tool_calls(long_df, tools), messages_per_part
    )

    def build_short_transcripts(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            yield _build_transcript(conv_id, _validate_messages(conv_rows, tools))

    sorted_df = _with_message_key(short_df.repartition("conv_id")).sortWithinPartitions(
        "conv_id", "turn", "key"
    )
    return map_rows(
        sorted_df, build_short_transcripts, _TRANSCRIPTS_SCHEMA, "json"
    ).unionByName(long_transcripts_df)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Validate, deduplicate and order messages, linking tool results to their calls.

    Returns ``conv_id``, ``position``, ``turn``, ``message`` (canonical JSON), ``n_calls`` and
    ``problems`` for each message. ``position`` is 1-based and follows a topological order: messages
    are sorted by turn, calls within a message follow their dependencies, and results directly
    follow the calling message in call order, regardless of where they were logged. ``tools`` maps
    each tool name to the JSON Schema of its arguments.

    Invalid messages are kept. ``problems`` is a sorted list of validation errors: "missing_id",
    "unknown_tool", "bad_json" (the arguments stay a string), "bad_arguments", "cycle",
    "unmet_dependency" (on an unknown or later call), "repeated_call", "no_result",
    "repeated_result" and "orphan_result". For repeated calls and results, only the first is linked.

    Exact duplicate rows are dropped. Null ``conv_id``s form one conversation, null turns sort first,
    and ties on turn are broken by row hash. A null role or text stays null in the JSON, and null
    arguments become an empty object. Other columns are ignored.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    rows = _with_message_key(_normalize_messages(messages))
    validate = partial(_validate_messages, tools=tools)
    validated_df = materialize_as_parquet(
        map_rows(rows, validate, _VALIDATED_SCHEMA, "message"), "chat-messages"
    )

    # Resolve links and ordering using only ids, so the text is shuffled just once, at the end.
    ids_df = validated_df.select(
        _conversation_key(), "turn", "key", "tool_call_id", "call_ids", "needed_ids"
    )
    order_by = ["place.turn", "place.key", "place.rank"]
    ranked_df = with_running_totals(
        _resolve_call_references(ids_df),
        {"position": lit(1)},
        order_by,
        within=["chat"],
    )

    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    contents_df = validated_df.withColumn("n_calls", size("call_ids")).withColumn(
        "copy", row_number
    )
    problems = array_sort(array_union("problems", "findings")).alias("problems")
    return (
        contents_df.filter(col("copy") == 1)
        .join(ranked_df, "key")
        .select("conv_id", "position", "turn", "message", "n_calls", problems)
    )


def format_chats(
    linked_df: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate linked messages by ``conv_id`` into a canonical ``{"messages":[...]}`` in ``json``.

    Conversations longer than ``messages_per_part`` are split across rows with a zero-based ``part``
    number. Each row has its own ``n_messages``, ``n_calls`` and ``problems``, and is ``valid`` if
    ``problems`` is empty.
    """
    part = expr(f"(position - 1) div {int(messages_per_part)}").alias("part")
    sorted_messages = sort_array(
        collect_list(struct("position", "message", "problems"))
    )
    parts_df = linked_df.groupBy("conv_id", part).agg(
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        sorted_messages.alias("rows"),
    )
    body = array_join("rows.message", ",")
    return parts_df.withColumns(
        {
            "problems": flatten("rows.problems"),
            "valid": size(flatten("rows.problems")) == 0,
            "json": concat(lit('{"messages":['), body, lit("]}")),
        }
    ).drop("rows")


def _conversation_key() -> Column:
    """Return ``conv_id`` as a null-safe join key."""
    return coalesce(col("conv_id").cast("string"), lit("")).alias("chat")


def _message_sort_key(rank: Column) -> Column:
    return named_struct(turn=col("turn"), key=col("key"), rank=rank)


def _resolve_call_references(ids_df: DataFrame) -> DataFrame:
    """Return the reference errors (``findings``) and sort key (``place``) for each message ``key``.

    A linked result takes the sort key of its call. Calls and results are first deduplicated to one
    row per id, so their hash join has no hot key.
    """

    def build_refs(kind: str, ids: Column) -> Column:
        return transform(
            ids,
            lambda ref_id, rank: named_struct(
                kind=kind, id=ref_id, place=_message_sort_key(rank)
            ),
        )

    def get_first_refs(kind: str) -> DataFrame:
        return (
            refs_df.filter(col("kind") == kind)
            .groupBy(*join_keys)
            .agg(F.min("place").alias(kind))
        )

    join_keys = ["chat", "id"]
    all_refs = concat(
        build_refs("call", col("call_ids")),
        build_refs("result", array("tool_call_id")),
        build_refs("need", col("needed_ids")),
    )
    refs_df = ids_df.select("chat", inline(all_refs)).filter(col("id").isNotNull())
    links_df = get_first_refs("call").join(
        get_first_refs("result").hint("shuffle_hash"), join_keys, "left"
    )

    sort_key = col("place")
    first_call = col("call")
    first_result = col("result")
    is_call, is_result, is_dependency = (
        col("kind") == kind for kind in ("call", "result", "need")
    )
    problem = first_matching_condition(
        {
            "repeated_call": is_call & (sort_key != first_call),
            "no_result": is_call & first_result.isNull(),
            "orphan_result": is_result & first_call.isNull(),
            "repeated_result": is_result & (sort_key != first_result),
            "unmet_dependency": is_dependency
            & (first_call.isNull() | (first_call > sort_key)),
        }
    )
    resolved_df = salted_join(refs_df, links_df, join_keys, identity=["place"]).select(
        "chat",
        "place.key",
        concat(problem, lit(": "), "id").alias("finding"),
        when(is_result & (sort_key == first_result), first_call).alias("after"),
    )
    log_order_df = ids_df.select(
        "chat", "key", _message_sort_key(lit(-1)).alias("logged")
    )
    return (
        union_by_name(
            [log_order_df, resolved_df.dropna("all", subset=["finding", "after"])]
        )
        .groupBy("chat", "key")
        .agg(
            collect_set("finding").alias("findings"),
            coalesce(F.min("after"), F.min("logged")).alias("place"),
        )
    )


def _build_transcript(conv_id: int | None, validated_messages: Iterable[dict]) -> dict:
    """Build a short conversation's single-part transcript from validated messages in log order."""
    messages = list(
        {message["key"]: message for message in validated_messages}.values()
    )
    call_positions, result_indices = {}, {}
    for index, message in enumerate(messages):
        result_indices.setdefault(message["tool_call_id"], index)
        for rank, call_id in enumerate(message["call_ids"]):
            call_positions.setdefault(call_id, (index, rank))
    call_positions.pop(None, None)
    result_sort_keys = {
        result_indices[i]: position
        for i, position in call_positions.items()
        if i in result_indices
    }

    def iter_problems(index: int) -> Iterator[str]:
        message = messages[index]
        yield from message["problems"]
        for rank, call_id in enumerate(message["call_ids"]):
            if call_id in call_positions and call_positions[call_id] != (index, rank):
                yield f"repeated_call: {call_id}"
            elif call_id in call_positions and call_id not in result_indices:
                yield f"no_result: {call_id}"
        if (
            tool_call_id := message["tool_call_id"]
        ) is not None and index not in result_sort_keys:
            yield f"{'repeated_result' if tool_call_id in call_positions else 'orphan_result'}: {tool_call_id}"
        for dep_id in message["needed_ids"]:
            if dep_id not in call_positions or call_positions[dep_id][0] > index:
                yield f"unmet_dependency: {dep_id}"

    order = sorted(
        range(len(messages)), key=lambda index: result_sort_keys.get(index, (index, -1))
    )
    problems = [
        problem for index in order for problem in sorted(set(iter_problems(index)))
    ]
    return {
        "conv_id": conv_id,
        "part": 0,
        "n_messages": len(messages),
        "n_calls": sum(len(message["call_ids"]) for message in messages),
        "problems": problems,
        "valid": not problems,
        "json": '{"messages":['
        + ",".join(messages[index]["message"] for index in order)
        + "]}",
    }


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Select the message columns and replace invalid UTF-8.

    Null array elements are dropped, and null arrays become empty arrays.
    """

    def normalize_call(call: Column) -> Column:
        string_fields = {
            name: make_valid_utf8(call[name]) for name in ("id", "name", "arguments")
        }
        dep_ids = transform(array_compact(call["depends_on"]), make_valid_utf8)
        return named_struct(**string_fields, depends_on=coalesce(dep_ids, array()))

    calls = transform(array_compact("tool_calls"), normalize_call)
    return messages.select(
        *(col(name).cast("bigint") for name in ("conv_id", "turn")),
        *(
            make_valid_utf8(name).alias(name)
            for name in ("role", "text", "tool_call_id")
        ),
        coalesce(calls, array()).alias("tool_calls"),
    )


def _with_message_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", substring(digest(to_json(struct("*"))), 1, 16))


def _validate_messages(
    rows: Iterable[dict], tools: Mapping[str, Mapping]
) -> Iterator[dict]:
    """Validate and serialize each message independently, without cross-message checks."""
    return (_validate_message(row, tools) for row in rows)


def _validate_message(row: dict, tools: Mapping[str, Mapping]) -> dict:
    sorted_calls, blocked_calls = _topological_sort(row["tool_calls"])
    problems = [f"cycle: {call['id']}" for call in blocked_calls]
    calls = []
    for call in sorted_calls + blocked_calls:
        arguments, call_problems = _validate_call(call, tools)
        problems += call_problems
        optional_fields = (
            {"depends_on": sorted(set(call["depends_on"]))}
            if call["depends_on"]
            else {}
        )
        calls.append(
            {
                "id": call["id"],
                "name": call["name"],
                "arguments": arguments,
                **optional_fields,
            }
        )

    message = {"role": row["role"], "content": row["text"]}
    if calls:
        message["tool_calls"] = calls
    if row["tool_call_id"] is not None:
        message["tool_call_id"] = row["tool_call_id"]
    call_ids = [call["id"] for call in calls]
    dep_ids = {dep_id for call in calls for dep_id in call.get("depends_on", ())}
    return row | {
        "message": json_values.canonical(message, depth=-3),
        "call_ids": call_ids,
        "needed_ids": sorted(dep_ids.difference(call_ids)),
        "problems": problems,
    }


def _validate_call(
    call: dict, tools: Mapping[str, Mapping]
) -> tuple[object, list[str]]:
    """Return the call's parsed arguments and any validation errors."""
    problems = [f"missing_id: {call['name']}"] if call["id"] is None else []
    if call["name"] not in tools:
        problems.append(f"unknown_tool: {call['id']}")
    try:
        arguments = json_values.parse(
            "{}" if call["arguments"] is None else call["arguments"]
        )
    except ValueError:
        return call["arguments"], [*problems, f"bad_json: {call['id']}"]
    violations = json_values.iter_violations(arguments, tools.get(call["name"], True))
    return arguments, problems + [
        f"bad_arguments: {call['id']} {violation}" for violation in violations
    ]


def _topological_sort(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Sort calls with Kahn's algorithm, breaking ties by input order.

    Returns the sorted calls and the calls blocked by a dependency cycle.
    """
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    pending_deps = [
        {index_by_id[i] for i in call["depends_on"] if i in index_by_id}
        for call in calls
    ]
    dependents = defaultdict(list)
    for index, deps in enumerate(pending_deps):
        for dep in deps:
            dependents[dep].append(index)

    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    sorted_calls = []
    while ready:
        index = heapq.heappop(ready)
        sorted_calls.append(calls[index])
        for dependent in dependents[index]:
            pending_deps[dependent].remove(index)
            if not pending_deps[dependent]:
                heapq.heappush(ready, dependent)
    return sorted_calls, [
        call for call, deps in zip(calls, pending_deps, strict=True) if deps
    ]
