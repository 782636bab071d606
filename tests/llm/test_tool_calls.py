"""Tests for linking, ordering, validating and serialising tool calls. All messages are synthetic."""

import json
import random

import pytest

from tests.llm.corpus import records
from tillbook.llm import joins, tool_arguments
from tillbook.llm.tool_calls import link_tool_calls, build_transcripts

TOOLS = {
    "add": {
        "type": "object",
        "properties": {
            "a": {"type": "integer", "minimum": 0},
            "b": {"type": "integer"},
        },
        "required": ["a"],
        "additionalProperties": False,
    }
}
MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<name: string, arguments: string, id: string>>, tool_call_id string, "
    "json string, position string, kind string, step string, call_id string"
)


def call(call_id, arguments='{"a": 1}', name="add"):
    return name, arguments, call_id


def make_result_ref_args(*call_ids):
    return json.dumps(
        {
            key: {"$result": call_id}
            for key, call_id in zip("ab", call_ids, strict=False)
        }
    )


def make_text_message(turn, text, role="user", conversation=1):
    return conversation, turn, role, text, None, None


def calls(turn, *tool_calls, conversation=1):
    return conversation, turn, "assistant", None, list(tool_calls), None


def make_tool_response(turn, call_id, text="2", conversation=1):
    return conversation, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, messages, **options):
    rows = [(*message, *["clash"] * 5) for message in messages]
    return link_tool_calls(
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(2), TOOLS, **options
    )


def summarize_events(events_df):
    def get_label(message):
        default_label = (
            message["tool_call"]["id"] if "tool_call" in message else message["content"]
        )
        return message.get("tool_call_id", default_label)

    rows = sorted(
        records(events_df), key=lambda row: (row["conv_id"] or 0, row["position"])
    )
    return [
        (row["kind"], get_label(json.loads(row["json"])), *row["problems"])
        for row in rows
    ]


def test_transcript_is_canonical_json_in_dependency_order(spark):
    messages = [
        make_tool_response(9, "first", "late"),
        make_text_message(0, 'Add "é"\n\x1f\x7f😀'),
        calls(
            1,
            call("second", make_result_ref_args("first")),
            call("first", '{ "b": 2.0, "a": 1e1 }'),
        ),
        make_tool_response(2, "second", "early"),
        make_text_message(3, "Done", "assistant"),
    ]
    (row,) = records(build_transcripts(run_link_tool_calls(spark, messages + messages)))
    assert row["json"] == (
        '[{"content":"Add \\"é\\"\\n\\u001f\x7f😀","role":"user"},'
        '{"role":"assistant","tool_call":{"arguments":{"a":10,"b":2},"id":"first","name":"add"}},'
        '{"content":"late","role":"tool","tool_call_id":"first"},'
        '{"role":"assistant","tool_call":'
        '{"arguments":{"a":{"$result":"first"}},"id":"second","name":"add"}},'
        '{"content":"early","role":"tool","tool_call_id":"second"},'
        '{"content":"Done","role":"assistant"}]'
    )
    assert (row["n_messages"], row["n_calls"], row["n_results"], row["valid"]) == (
        6,
        2,
        2,
        True,
    )


def test_reports_all_validation_errors_without_dropping_events(spark):
    messages = [
        make_text_message(None, None, None, conversation=None),
        calls(
            1,
            call("x", make_result_ref_args("y")),
            call("y", make_result_ref_args("x")),
            call("z", make_result_ref_args("later")),
        ),
        calls(
            2,
            call("later", '{"a": -1, "c": 0}'),
            call("cut", '{"a'),
            call(None, None, "mul"),
        ),
        make_tool_response(3, "later"),
        make_tool_response(4, "later", "again"),
        make_tool_response(5, None),
        calls(6, call("later")),
        make_tool_response(0, "x", "long " * 300_000, conversation=2),
    ]
    argument_errors = (
        "invalid_arguments $.a: minimum",
        "invalid_arguments $.c: not allowed",
    )
    assert summarize_events(run_link_tool_calls(spark, messages)) == [
        ("text", ""),
        ("call", "z", "unmet_dependency", "missing_result"),
        ("call", "x", "cyclic_dependency", "missing_result"),
        ("call", "y", "cyclic_dependency", "missing_result"),
        ("call", "later", *argument_errors),
        ("result", "later"),
        ("call", "cut", "malformed_arguments", "missing_result"),
        ("call", None, "unknown_tool", "missing_result"),
        ("result", "later", "repeated_result"),
        ("result", None, "orphan_result"),
        ("call", "later", "repeated_call_id"),
        ("result", "x", "orphan_result"),
    ]


def test_long_conversation_with_tied_turns_has_same_order_across_plans(
    spark, contrary_spark, monkeypatch
):
    rng, call_ids, messages = random.Random(1), [], []
    for turn in range(60):
        tool_calls = []
        for _ in range(4):
            dependency_ids = rng.choices(call_ids[-5:], k=2) if call_ids else []
            call_ids.append(f"call {len(call_ids)}")
            tool_calls.append(
                call(
                    call_ids[-1],
                    (
                        make_result_ref_args(*dependency_ids)
                        if dependency_ids
                        else '{"a": 1}'
                    ),
                )
            )
            messages.append(make_tool_response(turn + rng.randrange(50), call_ids[-1]))
        messages += [
            calls(turn, *rng.sample(tool_calls, 4)),
            make_text_message(turn, f"remark {turn}"),
        ]

    def collect_transcript_parts(session):
        rng.shuffle(messages)
        events_df = run_link_tool_calls(session, messages, messages_per_part=100)
        return sorted(
            records(build_transcripts(events_df)), key=lambda row: row["part"]
        )

    parts = collect_transcript_parts(spark)
    resolved_ids = set()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert parts == collect_transcript_parts(contrary_spark)
    assert [(row["n_messages"], row["valid"]) for row in parts] == [(100, True)] * 5 + [
        (40, True)
    ]
    for message in (message for row in parts for message in json.loads(row["json"])):
        assert set(tool_arguments.find_result_references(message)) <= resolved_ids
        resolved_ids.add(message.get("tool_call_id"))
    assert resolved_ids >= set(call_ids)


def test_events_are_independent_of_part_size(spark):
    messages = [make_text_message(0, "alone", conversation=3)] + [
        make_text_message(0, "echo", conversation=4)
    ] * 50
    for conversation in (None, 1):
        messages += 2 * [
            make_text_message(None, "a tie", conversation=conversation),
            make_text_message(None, "another", conversation=conversation),
            calls(
                1,
                call("y", make_result_ref_args("x")),
                call("x"),
                call("x"),
                conversation=conversation,
            ),
            make_tool_response(0, "y", conversation=conversation),
            make_tool_response(2, "y", "again", conversation=conversation),
        ]

    def collect_events(part_size):
        rows = records(
            run_link_tool_calls(spark, messages, messages_per_part=part_size)
        )
        assert all(row.pop("part") == row["position"] // part_size for row in rows)
        return sorted(rows, key=lambda row: (row["conv_id"] or 0, row["position"]))

    single_part_events = collect_events(1000)
    assert [row["position"] for row in single_part_events] == [
        *range(7),
        *range(7),
        0,
        0,
    ]
    assert collect_events(3) == single_part_events


def test_short_conversations_are_ordered_and_serialised_in_one_shuffle(spark, capsys):
    build_transcripts(
        run_link_tool_calls(
            spark,
            [
                make_text_message(0, "Add"),
                calls(1, call("x")),
                make_tool_response(2, "x"),
            ],
        )
    ).explain()
    exchanges = [
        line for line in capsys.readouterr().out.splitlines() if " Exchange " in line
    ]
    assert sum("part#" in line for line in exchanges) == 1
    assert not any("text#" in line or "rangepartitioning" in line for line in exchanges)


def test_empty_input_returns_no_transcripts(spark):
    assert build_transcripts(run_link_tool_calls(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": "integer"}, ["$: type"]),
        (None, {"type": ["string", "null"], "minLength": 1}, []),
        (True, {"enum": [1]}, ["$: enum"]),
        ("ab", {"maxLength": 1, "pattern": "^b"}, ["$: maxLength", "$: pattern"]),
        (
            [1, "x"],
            {"items": {"type": "number"}, "minItems": 3},
            ["$: minItems", "$[1]: type"],
        ),
        (1.5, {"anyOf": [{"type": "integer"}, {"maximum": 1}]}, ["$: anyOf"]),
        ({"a": {}}, {"properties": {"a": {"required": ["b"]}}}, ["$.a.b: required"]),
    ],
)
def test_violations_report_json_path_and_schema_keyword(value, schema, expected):
    assert list(tool_arguments.violations(value, schema)) == expected


@pytest.mark.parametrize("text", ['{"a": 1, "a": 2}', "NaN", "1e999", "{'a': 1}"])
def test_parse_rejects_non_strict_json(text):
    with pytest.raises(ValueError):
        tool_arguments.parse(text)


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        tool_arguments.check_schema({"properties": {"a": {"oneOf": []}}})
