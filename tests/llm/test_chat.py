"""Tests for chat formatting. All conversations are synthetic."""

import json
import random

from pyspark.sql import functions as F

from rosterlake.llm.chat import format_conversations
from rosterlake.llm.corpus import read_table
from rosterlake.llm.json_schema import find_schema_violations
from rosterlake.llm.tool_calls import link_tool_calls
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from tests.llm.support import NO_BROADCASTS, uses_python, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

MESSAGES_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, tool_calls STRING, tool_call_id STRING"
TOOLS = [
    ("add", '{"required": ["a"], "properties": {"a": {"type": "integer"}}}'),
    ("free", None),
]


def call(call_id, *depends_on, name="free", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls)


def answers(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def format_messages(spark, rows, **options):
    messages = with_conflicting_columns(
        create_local_dataframe(spark, rows, MESSAGES_SCHEMA),
        "json",
        "call_id",
        "name",
        "part",
    )
    tools = create_local_dataframe(spark, TOOLS * 2, "name STRING, parameters STRING")
    return format_conversations(messages, tools, **options)


def canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_conversation_is_linked_ordered_and_serialized_as_canonical_json(spark):
    first_call = call(
        "z", name="add", arguments='{ "b": {"y": 1.50, "x": null}, "a": 1 }'
    )
    rows = [
        (1, 4, "assistant", 'It is "3"\n😀'),
        answers(1, 2, "m", "3"),
        answers(1, 3, "z", None),
        make_tool_call_message(
            1, 1, call("m", "z", arguments={"k": [2, 1]}), first_call
        ),
        (1, 0, "user", "Sum?"),
    ]
    arguments = {"a": 1, "b": {"x": None, "y": 1.5}}
    messages = [
        {"role": "user", "content": "Sum?"},
        {"role": "tool_call", **call("z", name="add", arguments=arguments)},
        {"role": "tool", "tool_call_id": "z", "content": None},
        {"role": "tool_call", **call("m", "z", arguments={"k": [2, 1]})},
        {"role": "tool", "tool_call_id": "m", "content": "3"},
        {"role": "assistant", "content": 'It is "3"\n😀'},
    ]
    result = format_messages(spark, rows * 2)
    assert collect_tuples(result) == [
        (1, 0, canonical_json({"messages": messages}), 6, 2, [], True)
    ]
    assert not uses_python(result)


def test_reports_validation_errors_without_dropping_messages(spark):
    def make_calls_with_results(conv_id, *calls):
        return [
            make_tool_call_message(conv_id, 1, *calls),
            *(answers(conv_id, 2, tool_call["id"]) for tool_call in calls),
        ]

    rows = [
        make_tool_call_message(1, 1, call("a")),
        answers(2, 1, "a"),
        *make_calls_with_results(3, call("a")),
        answers(3, 5, "a", "again"),
        *make_calls_with_results(4, call("a", "b"), call("b", "a"), call("c")),
        *make_calls_with_results(5, call("a", "later")),
        make_tool_call_message(5, 3, call("later", "a")),
        answers(5, 0, "later"),
        *make_calls_with_results(
            6, call("a", name="nope"), call("b", arguments="{oops")
        ),
        *make_calls_with_results(7, call("a", name="add", arguments={"a": "1"})),
        (8, 1, "assistant", "hm", "[{broken"),
        *make_calls_with_results(9, call(None)),
        *make_calls_with_results(10, call("a"), call("a", arguments={"other": 1})),
    ]
    assert sorted(
        collect_tuples(
            format_messages(spark, rows), "conv_id", "n_messages", "problems"
        )
    ) == [
        (1, 1, ["a: missing_result"]),
        (2, 1, ["a: result_without_call"]),
        (3, 3, ["a: repeated_result"]),
        (4, 6, ["a: dependency_cycle", "b: dependency_cycle"]),
        (5, 4, ["a: unmet_dependency", "later: result_before_call"]),
        (6, 4, ["a: unknown_tool", "b: malformed_arguments"]),
        (7, 2, ["a: wrong_type $.a"]),
        (8, 2, ["malformed_calls"]),
        (9, 2, ["missing_id", "missing_result", "result_without_call"]),
        (10, 3, ["a: repeated_id"]),
    ]


def test_skewed_call_id_keeps_earliest_result_and_reports_duplicates(spark):
    rows = [
        make_tool_call_message(1, 0, call("a"), call("b", "gone")),
        *[answers(1, 1, "b")] * 2,
    ]
    rows += [answers(1, turn, "a", f"try {turn}") for turn in range(1, 3001)]
    tools = create_local_dataframe(spark, TOOLS, "name STRING, parameters STRING")
    with temporary_settings(spark, NO_BROADCASTS):
        linked = link_tool_calls(
            create_local_dataframe(spark, rows, MESSAGES_SCHEMA), tools
        )
        assert_same_rows(
            collect_tuples(linked.answers.select("result.text")), [("try 1",), ("ok",)]
        )
        assert sorted(collect_tuples(linked.stray_results, "turn", "problems")) == [
            (turn, ["repeated_result"]) for turn in range(2, 3001)
        ]
        assert collect_tuples(linked.unmet) == [(1, 0, "b", ["unmet_dependency"])]
        assert (
            "ShuffledHashJoin"
            in linked.answers._jdf.queryExecution().executedPlan().toString()
        )


def test_unanswered_call_with_null_conv_id_or_turn_yields_one_row(spark):
    rows = [
        make_tool_call_message(None, 0, call("a", "gone")),
        make_tool_call_message(1, None, call("a", "gone")),
    ]
    assert (
        collect_tuples(format_messages(spark, rows), "n_calls", "problems")
        == [(1, ["unplaced"])] * 2
    )


def test_tool_calls_are_topologically_sorted(spark):
    rng, rows = random.Random(5), []
    for conv_id in range(40):
        ids = rng.sample("abcdefghijklmnop", 12)
        calls = [
            call(call_id, *rng.sample(ids[:n], min(n, 2)))
            for n, call_id in enumerate(ids)
        ]
        rows += [make_tool_call_message(conv_id, 0, *rng.sample(calls, 12))]
        rows += [answers(conv_id, rng.randint(1, 9), call_id) for call_id in ids]
    with temporary_settings(spark, NO_BROADCASTS):
        results = collect_tuples(format_messages(spark, rows), "json", "valid")
    assert len(results) == 40
    for text, valid in results:
        completed_ids = set()
        for message in json.loads(text)["messages"]:
            assert set(message.get("depends_on", ())) <= completed_ids
            completed_ids.add(message.get("tool_call_id"))
        assert valid and len(completed_ids - {None}) == 12


def test_handles_nulls_ties_long_texts_and_long_conversations(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, None, None, "[]"),
        (1, 1, "user", "b"),
        (1, 1, "user", ""),
        (1, 2, "user", long_text),
    ]
    rows += [
        (1, None, "user", "when?"),
        (None, 0, "user", "where?"),
        (None, 1, "user", "where?"),
    ]

    def make_expected_json(*contents):
        messages = [
            {"content": text, "role": None if text is None else "user"}
            for text in contents
        ]
        return canonical_json({"messages": messages})

    assert_same_rows(
        collect_tuples(
            format_messages(spark, rows, turns_per_part=2),
            "conv_id",
            "part",
            "json",
            "problems",
        ),
        [
            (1, 0, make_expected_json(None, "", "b"), []),
            (1, 1, make_expected_json(long_text), []),
            (1, None, make_expected_json("when?"), ["unplaced"]),
            *[(None, None, make_expected_json("where?"), ["unplaced"])] * 2,
        ],
    )
    assert format_messages(spark, []).isEmpty()


def test_conversations_without_tool_columns_round_trip(spark, sample):
    turns = read_table(spark, sample, "conversations")
    no_tools = create_local_dataframe(spark, [], "name STRING, parameters STRING")
    parsed = [
        (conv_id, message["role"], message["content"])
        for conv_id, text in sorted(
            collect_tuples(format_conversations(turns, no_tools), "conv_id", "json")
        )
        for message in json.loads(text)["messages"]
    ]
    assert parsed == collect_tuples(
        turns.orderBy("conv_id", "turn"), "conv_id", "role", "text"
    )


def test_validates_nested_schemas(spark):
    point = {
        "properties": {"x": {"type": "number", "minimum": 0, "maximum": 9}},
        "required": ["x"],
    }
    route = {
        "properties": {"legs": {"items": {"items": point}}},
        "additionalProperties": False,
    }
    cases = [
        ({"legs": [[{"x": 0}, {"x": 9.0, "y": 1}], []]}, route, []),
        (
            {"legs": [[{"x": -1}, {}]]},
            route,
            ["missing $.legs[0][1].x", "too_small $.legs[0][0].x"],
        ),
        ({"legs": [], "a.b": None}, route, ["not_allowed $.a.b"]),
        ({"x": 10}, point, ["too_large $.x"]),
        ({"x": "10"}, point, ["wrong_type $.x"]),
        ({"x": None}, point, ["wrong_type $.x"]),
        (
            [2.0, 2.5, None],
            {"items": {"type": ["integer", "null"]}},
            ["wrong_type $[1]"],
        ),
        ([1, "1", True], {"items": {"enum": ["1", True]}}, ["not_in_enum $[0]"]),
        ({"k": 1}, {"additionalProperties": {"type": "boolean"}}, ["wrong_type $.k"]),
        ([], {"type": "object", "required": ["a"]}, ["wrong_type $"]),
        ("anything", {}, []),
    ]
    assert_violations(spark, cases)


def test_constraints_apply_only_to_matching_types(spark):
    length_schema = {
        "minLength": 2,
        "maxLength": 3,
        "minItems": 2,
        "maxItems": 3,
        "maxProperties": 1,
    }
    numeric_schema = {"exclusiveMinimum": 0, "exclusiveMaximum": 1, "multipleOf": 0.1}
    cases = [
        ("😀", length_schema, ["too_short $"]),
        ("abcd", length_schema, ["too_long $"]),
        ([1], length_schema, ["too_short $"]),
        ([1, 2, 3, 4], length_schema, ["too_long $"]),
        ({"a": 1, "b": 2}, length_schema, ["too_long $"]),
        ({}, {"minProperties": 1}, ["too_short $"]),
        (["ab", [1, 2], 12345, None], {"items": length_schema}, []),
        (
            [0, 0.3, 0.35, 1, "7"],
            {"items": numeric_schema},
            ["too_small $[0]", "not_a_multiple $[2]", "too_large $[3]"],
        ),
        (["a1", "1a", 5], {"items": {"pattern": "^[a-z]"}}, ["pattern_mismatch $[1]"]),
        (
            [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}],
            {"uniqueItems": True},
            ["repeated_items $"],
        ),
        ([1, 1], {"uniqueItems": False}, []),
        ([None, 0], {"items": {"const": None}}, ["not_in_enum $[1]"]),
    ]
    assert_violations(spark, cases)


def test_schema_combinators_are_evaluated_bottom_up(spark):
    nullable_schema = {
        "anyOf": [{"type": "array", "items": {"type": "integer"}}, {"type": "null"}]
    }
    one_of_schema = {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}
    cases = [
        ([[1], None, [1, "x"]], {"items": nullable_schema}, ["no_option_fits $[2]"]),
        (
            [2, 6, 7],
            {"items": one_of_schema},
            ["not_exactly_one_fits $[1]", "not_exactly_one_fits $[2]"],
        ),
        (
            [2, 6],
            {"items": {"not": {"anyOf": [one_of_schema, False]}}},
            ["not_allowed $[0]"],
        ),
        (
            5,
            {"allOf": [{"minimum": 6}, True, {"maximum": 4}]},
            ["too_small $", "too_large $"],
        ),
        (5, {"anyOf": [False, True]}, []),
        (5, {"not": False}, []),
        (5, False, ["not_allowed $"]),
    ]
    assert_violations(spark, cases)


def test_resolves_refs_and_reports_unchecked_keywords(spark):
    node_schema = {
        "properties": {"n": {"type": "integer"}, "next": {"$ref": "#/$defs/a~1b"}}
    }
    recursive_schema, nested = {
        "$defs": {"a/b": node_schema},
        "$ref": "#/$defs/a~1b",
    }, {"n": "x"}
    for _ in range(20):
        nested = {"n": 1, "next": nested}
    cases = [
        (nested, recursive_schema, [f"wrong_type ${'.next' * 20}.n"]),
        (1, {"allOf": [{"$ref": "#"}, {"$ref": "#"}]}, []),
        (1, {"$ref": "#/$defs/absent"}, ["unchecked_$ref $"]),
        (1, {"$ref": "other.json#/a"}, ["unchecked_$ref $"]),
        (
            [1],
            {"contains": {"const": 2}, "description": "A note"},
            ["unchecked_contains $"],
        ),
        ([1], {"items": [{"const": 2}]}, ["unchecked_items $"]),
    ]
    assert_violations(spark, cases)


def assert_violations(spark, cases):
    rows = [(json.dumps(value), json.dumps(schema)) for value, schema, _ in cases]
    violations = create_local_dataframe(
        spark, rows, "value STRING, schema STRING"
    ).select(
        find_schema_violations(F.parse_json("value"), F.parse_json("schema")).alias(
            "found"
        )
    )
    assert collect_tuples(violations) == [(expected,) for *_, expected in cases]
