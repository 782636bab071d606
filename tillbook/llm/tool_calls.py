"""Convert chat logs with tool calls into canonical transcripts.

The input has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an
array of ``id``, ``name`` and JSON ``arguments``) and, for tool results, ``tool_call_id``. Results
may be logged late or out of order. An argument ``{"$result": id}`` declares a dependency on another
call.

Calls and results are hash-joined on conversation and call ID. The calls in a message are sorted
topologically and each is followed by its result, so dependencies precede the calls that use them.

No step collects more than one part of a conversation. Most conversations fit in a single part, so
one shuffle is enough to deduplicate, sort and serialize them. Longer conversations first go through
a distributed sort to find their part boundaries.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.blocks import text_or_empty
from tillbook.llm.joins import is_broadcastable, split_by_id, with_lookup
from tillbook.llm.tool_arguments import (
    canonical,
    check_schema,
    parse,
    find_result_references,
    violations,
)
from tillbook.operators.groups import null_safe_join
from tillbook.operators.ordered import range_partition, with_window_columns
from tillbook.sources.storage import materialize

_CALL_KEYS = ("conv_id", "call_id")
# A content hash identifies a message within its turn. Its text is step 0 and its calls start at 1.
_POSITION_COLUMNS = ("turn", "message", "step")
_CALL_COLUMNS = (
    "conv_id long, turn long, message long, step int, call_id string, json string, "
    "needs array<string>, problems array<string>"
)
_TOOL_CALLS = "array<struct<id: string, name: string, arguments: string>>"


def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, Mapping], messages_per_part: int = 1024
) -> DataFrame:
    """Link tool calls to their results and return one row per text, call and result.

    Output columns are ``conv_id``, ``part``, ``position``, ``kind``, ``json`` and ``problems``.
    Conversations are split into parts of ``messages_per_part`` positions, numbered from 0.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Invalid records are flagged,
    never dropped. Calls can be flagged with ``unknown_tool``, ``malformed_arguments``,
    ``invalid_arguments <where>``, ``cyclic_dependency``, ``unmet_dependency``, ``missing_result``
    or ``repeated_call_id``. Results flagged with ``orphan_result`` or ``repeated_result`` keep
    their logged position. If several calls or results share an ID, the first is linked.

    Duplicate rows are removed. Null conversation IDs form one conversation, null turns sort first,
    and ties within a turn are broken deterministically. A null call ID never matches.
    """
    for schema in tools.values():
        check_schema(schema)
    normalized = _normalize_messages(messages)
    sizes = normalized.groupBy("conv_id").agg(
        F.sum(1 + F.size("tool_calls")).alias("at_most")
    )
    long_ids = materialize(
        sizes.where(F.col("at_most") > messages_per_part), "long-conversations"
    )
    long_convs, short_convs = split_by_id(normalized, long_ids, "conv_id")
    events = _extract_events(short_convs, tools).withColumn(
        "part", F.lit(0).cast("long")
    )
    if not long_ids.isEmpty():
        long_convs = materialize(long_convs.distinct(), "messages", compression="zstd")
        events = events.unionByName(
            _assign_parts(_extract_events(long_convs, tools), messages_per_part)
        )

    part_window = Window.partitionBy("conv_id", "part").orderBy("place", "kind")
    numbered = events.withColumns(
        {
            "position": F.col("part") * messages_per_part
            + F.dense_rank().over(part_window)
            - 1,
            "is_repeat": F.row_number().over(part_window) > F.rank().over(part_window),
        }
    )
    return numbered.where("NOT is_repeat").select(
        "conv_id", "part", "position", "kind", "json", "problems"
    )


def build_transcripts(events: DataFrame) -> DataFrame:
    """Aggregate the output of ``link_tool_calls`` into one canonical JSON array per conversation.

    Long conversations span multiple rows, numbered by ``part``. Each row includes message, call and
    result counts, its distinct ``problems``, and a ``valid`` flag.
    """
    parts = events.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("position", "json", "problems"))).alias(
            "events"
        ),
        F.count("*").alias("n_messages"),
        F.count_if(F.col("kind") == "call").alias("n_calls"),
        F.count_if(F.col("kind") == "result").alias("n_results"),
    )
    problems = F.sort_array(F.array_distinct(F.flatten("events.problems")))
    return parts.withColumns(
        {
            "problems": problems,
            "valid": F.size(problems) == 0,
            "json": F.concat(F.lit("["), F.array_join("events.json", ","), F.lit("]")),
        }
    ).drop("events")


def _normalize_messages(messages: DataFrame) -> DataFrame:
    def select_call_fields(call: Column) -> Column:
        return F.struct(call["id"], call["name"], call["arguments"])

    calls = F.transform("tool_calls", select_call_fields).cast(_TOOL_CALLS)
    typed = messages.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        "role",
        text_or_empty().alias("text"),
        F.coalesce(calls, F.array().cast(_TOOL_CALLS)).alias("tool_calls"),
        F.col("tool_call_id").cast("string").alias("call_id"),
    )
    content = F.to_json(F.struct("role", "text", "tool_calls", "call_id"))
    return typed.withColumns({"message": F.xxhash64(content), "step": F.lit(0)})


def _extract_events(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Extract text, call and result events from complete conversations.

    Duplicate rows produce identical events.
    """
    is_result = F.col("call_id").isNotNull() | F.col("role").eqNullSafe("tool")
    has_calls = F.size("tool_calls") > 0

    schema = StructType.fromDDL(_CALL_COLUMNS)
    call_messages = messages.where(has_calls).select(
        "conv_id", "turn", "message", "role", "tool_calls"
    )
    calls = call_messages.mapInArrow(
        partial(_parse_call_batches, dict(tools), to_arrow_schema(schema)), schema
    )
    calls = materialize(calls, "calls", compression="zstd")
    results = messages.where(is_result)
    call_lookup = materialize(
        _build_call_lookup(calls, results), "links", compression="zstd"
    )
    can_broadcast = is_broadcastable(call_lookup)
    join_lookup = partial(
        with_lookup,
        table=call_lookup,
        keys=_CALL_KEYS,
        spread_by="message",
        small=can_broadcast,
    )

    texts = messages.where(~is_result & (~has_calls | (F.col("text") != ""))).select(
        "conv_id",
        _place().alias("place"),
        F.lit("text").alias("kind"),
        _to_canonical_json(content=F.col("text"), role=F.col("role")),
        F.array().cast("array<string>").alias("problems"),
    )
    return texts.union(_call_events(calls, join_lookup)).union(
        _result_events(join_lookup(results))
    )


def _assign_parts(events: DataFrame, messages_per_part: int) -> DataFrame:
    """Add a ``part`` number to deduplicated events. Supports conversations of any length."""
    partitioned = range_partition(events, ["conv_id"], ["place", "kind"])
    numbered = with_window_columns(partitioned, running={"number": F.lit(1)})
    part = F.expr(f"(number - 1) div {messages_per_part}")
    return numbered.select(*events.columns, part.alias("part"))


def _place() -> Column:
    return F.struct(*_POSITION_COLUMNS)


def _build_call_lookup(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Build the hash-join lookup of each call ID's first ``called`` and ``answered`` positions."""
    call_positions = calls.select(*_CALL_KEYS, _place().alias("called"))
    result_positions = results.select(*_CALL_KEYS, _place().alias("answered"))
    return (
        call_positions.unionByName(result_positions, allowMissingColumns=True)
        .dropna(subset="call_id")
        .groupBy(*_CALL_KEYS)
        .agg(F.min("called").alias("called"), F.min("answered").alias("answered"))
    )


def _call_events(
    calls: DataFrame, join_lookup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    dependencies = calls.select(
        "conv_id", *_POSITION_COLUMNS, F.explode("needs").alias("call_id")
    )
    unmet_deps = (
        join_lookup(dependencies)
        .where(F.col("called").isNull() | (F.col("called") > _place()))
        .select("conv_id", *_POSITION_COLUMNS, F.lit(True).alias("unmet"))
        .distinct()
    )
    problems = _flags(
        unmet_dependency=F.col("unmet"),
        missing_result=F.col("answered").isNull(),
        repeated_call_id=F.col("called") != _place(),
    )
    return null_safe_join(
        join_lookup(calls), unmet_deps, ["conv_id", *_POSITION_COLUMNS], "left"
    ).select(
        "conv_id",
        _place().alias("place"),
        F.lit("call").alias("kind"),
        "json",
        F.concat("problems", problems).alias("problems"),
    )


def _result_events(linked_results: DataFrame) -> DataFrame:
    is_orphan = F.col("called").isNull()
    is_repeated = F.col("answered") != _place()
    return linked_results.select(
        "conv_id",
        F.when(is_orphan | is_repeated, _place())
        .otherwise(F.col("called"))
        .alias("place"),
        F.lit("result").alias("kind"),
        _to_canonical_json(
            content=F.col("text"), role=F.lit("tool"), tool_call_id=F.col("call_id")
        ),
        _flags(orphan_result=is_orphan, repeated_result=is_repeated).alias("problems"),
    )


def _to_canonical_json(**members: Column) -> Column:
    """Serialize to canonical JSON, lowercasing the hex in Spark's control-character escapes."""
    fields = [members[key].alias(key) for key in sorted(members)]
    normalized = raw_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    for digit in "ABCDEF":
        escape_pattern = rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}"
        normalized = F.regexp_replace(normalized, escape_pattern, f"$1{digit.lower()}")
    return (
        F.when(raw_json.contains("\\u00"), normalized).otherwise(raw_json).alias("json")
    )


def _flags(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def _parse_call_batches(
    tools: Mapping[str, Mapping], schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for message in batch.to_pylist():
            calls = [
                _validate_call(tools, message["role"], call)
                for call in message["tool_calls"]
            ]
            ordered = enumerate(_sort_topologically(calls), start=1)
            rows += [message | call | {"step": step} for step, call in ordered]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _validate_call(tools: Mapping[str, Mapping], role: str | None, call: dict) -> dict:
    """Parse a call and validate it against its tool's schema.

    Missing arguments default to an empty object. Malformed arguments are kept as a JSON string.
    """
    problems = [] if call["name"] in tools else ["unknown_tool"]
    try:
        arguments = parse(call["arguments"] or "{}")
        json = canonical({"role": role, "tool_call": call | {"arguments": arguments}})
        dependencies = {
            ref.encode(errors="replace").decode()
            for ref in find_result_references(arguments)
        }
        schema_errors = violations(arguments, tools.get(call["name"], True))
        problems += [f"invalid_arguments {location}" for location in schema_errors]
    except (ValueError, RecursionError):
        json, dependencies = canonical({"role": role, "tool_call": call}), set()
        problems.append("malformed_arguments")
    return {
        "call_id": call["id"],
        "json": json,
        "needs": sorted(dependencies),
        "problems": problems,
    }


def _sort_topologically(calls: list[dict]) -> list[dict]:
    """Sort a message's calls by dependency level, keeping only external call IDs in ``needs``.

    Calls in or downstream of a cycle come last, in their logged order.
    """
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    graph = TopologicalSorter()
    for index, call in enumerate(calls):
        graph.add(
            index,
            *(index_by_id[dep_id] for dep_id in call["needs"] if dep_id in index_by_id),
        )
        call["needs"] = [
            dep_id for dep_id in call["needs"] if dep_id not in index_by_id
        ]
    with suppress(CycleError):
        graph.prepare()
    order = []
    while ready := sorted(graph.get_ready()):
        order += ready
        graph.done(*ready)
    blocked = sorted(set(range(len(calls))) - set(order))
    for index in blocked:
        calls[index]["problems"].append("cyclic_dependency")
    return [calls[index] for index in order + blocked]
