"""All conversations in this file are synthetic test data."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanloom.llm import tool_arguments
from loanloom.llm.batches import python_values
from loanloom.llm.corpus import read_table
from loanloom.llm.tool_calls import validate_calls, format_conversations
from tests.llm.support import COLLIDING_COLUMN_NAMES, generate_text, read_sample_rows
from tests.support import as_if_large_and_skewed, shared_data_path

MESSAGES_SCHEMA = """conv_id long, turn long, role string, text string, tool_call_id string,
    tool_calls array<struct<name: string, id: string, arguments: string>>"""
LOOKUP_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1},
        "days": {"type": ["integer", "null"], "maximum": 7},
        "units": {"type": "array", "items": {"enum": ["C", 1]}},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"lookup": LOOKUP_TOOL_SCHEMA, "any": {}}


def make_tool_call(call_id, *dependencies):
    return (
        "any",
        call_id,
        json.dumps([{"$ref": dependency} for dependency in dependencies]),
    )


def make_tool_call_message(conv_id, turn, *calls):
    return (conv_id, turn, "assistant", None, None, list(calls))


def result(conv_id, turn, call_id, text="done"):
    return (conv_id, turn, "tool", text, call_id, None)


def make_text_message(conv_id, turn, text, role="user"):
    return (conv_id, turn, role, text, None, None)


def records(spark, rows, **options):
    extra_columns = dict.fromkeys(
        [*COLLIDING_COLUMN_NAMES, "calls", "conversation", "json", "part"], F.lit(0)
    )
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA).withColumns(
        extra_columns
    )
    output_rows = format_conversations(messages_df, TOOLS, **options).collect()
    return {(row.conv_id, row.part): row for row in output_rows}


def get_message_contents(record):
    return [message["content"] for message in json.loads(record.json)["messages"]]


@pytest.fixture(scope="module")
def formatted(spark):
    return records(
        spark,
        [
            make_text_message(1, 0, 'Wie "warm"?\n😀'),
            make_tool_call_message(
                1,
                1,
                make_tool_call("b", "a"),
                ("lookup", "a", '{ "days": 2.0, "city":"K\\u00f6ln" }'),
            ),
            result(1, 2, "b", "second"),
            make_text_message(1, 3, "Warm.", "assistant"),
            result(1, 4, "a", "first"),
            make_tool_call_message(
                2,
                0,
                make_tool_call("x", "y"),
                make_tool_call("y", "x"),
                ("nothing", "z", "{"),
                None,
            ),
            make_tool_call_message(
                2, 1, ("lookup", None, "{}"), make_tool_call("p", "x", "q", "absent")
            ),
            make_tool_call_message(2, 2, make_tool_call("q")),
            *(result(2, 3, call_id) for call_id in "xyzpa"),
            make_tool_call_message(3, 0, make_tool_call("same")),
            result(3, 1, "same", "one"),
            make_tool_call_message(3, 2, make_tool_call("same")),
            make_text_message(3, 3, "meanwhile"),
            result(3, 4, "same", "two"),
            *[
                make_text_message(None, None, "last"),
                make_text_message(None, 5, None, None),
                make_text_message(None, 5, ""),
            ]
            * 2,
            make_text_message(4, 0, generate_text(0, 200_000)),
        ],
    )


def test_results_follow_calls_in_dependency_order(formatted):
    assert formatted[1, 0][2:6] == (5, 2, 2, [])
    assert formatted[1, 0].json == (
        '{"messages":[{"content":"Wie \\"warm\\"?\\n😀","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"city":"Köln","days":2},"id":"a","name":"lookup"},'
        '{"arguments":[{"$ref":"a"}],"id":"b","name":"any"}]},'
        '{"content":"first","role":"tool","tool_call_id":"a"},'
        '{"content":"second","role":"tool","tool_call_id":"b"},'
        '{"content":"Warm.","role":"assistant"}]}'
    )


def test_reports_validation_errors_without_dropping_messages(formatted):
    assert formatted[2, 0][2:5] == (8, 6, 4)
    assert sorted(formatted[2, 0].problems) == [
        "$.city required",
        "a: orphan_result",
        "missing_id",
        "p: unknown_dependency",
        "p: unknown_dependency",
        "q: missing_result",
        "x: cycle",
        "y: cycle",
        "z: invalid_json",
        "z: unknown_tool",
    ]


def test_reused_call_id_matches_results_in_order(formatted):
    assert get_message_contents(formatted[3, 0]) == [
        None,
        "one",
        None,
        "two",
        "meanwhile",
    ]


def test_handles_nulls_ties_duplicates_and_long_text(formatted):
    assert get_message_contents(formatted[None, 0]) in (
        [None, "", "last"],
        ["", None, "last"],
    )
    assert get_message_contents(formatted[4, 0]) == [generate_text(0, 200_000)]


def test_long_conversation_is_split_into_parts(spark):
    rows = [
        make_tool_call_message(1, 2 * n, make_tool_call("same", *["first"] * (n > 0)))
        for n in range(300)
    ]
    rows += [
        make_tool_call_message(1, -1, make_tool_call("first")),
        *(result(1, 1000 + n, "same", str(n)) for n in range(300)),
    ]
    with as_if_large_and_skewed(spark):
        actual = records(spark, rows, messages_per_record=100)
    assert [actual[1, part].n_messages for part in range(len(actual))] == [100] * 6 + [
        1
    ]
    texts = [
        text for part in range(7) for text in get_message_contents(actual[1, part])
    ]
    assert texts == [None, *(text for n in range(300) for text in (None, str(n)))]
    problems = [problem for row in actual.values() for problem in row.problems]
    assert problems == ["first: missing_result"]


def test_splitting_preserves_message_order_and_validation_errors(spark):
    rng = random.Random(0)
    rows = []
    for n in range(4000):
        conv_id, turn = rng.choice([1] * 20 + [2, None]), rng.choice(
            [None, *range(200)]
        )
        call_id, dependency_id = (f"id{rng.randrange(30)}" for _ in range(2))
        candidates = (
            make_text_message(conv_id, turn, str(n)),
            make_tool_call_message(
                conv_id,
                turn,
                make_tool_call(call_id, dependency_id),
                make_tool_call(f"once{n}"),
            ),
            result(conv_id, turn, call_id, str(n)),
        )
        rows += [rng.choice(candidates)] * rng.choice([1, 1, 2])
    unsplit_records = records(spark, rows, messages_per_record=len(rows))
    with as_if_large_and_skewed(spark):
        split_records = records(spark, rows, messages_per_record=64)
    assert sum(record.n_messages for record in unsplit_records.values()) == 4000
    for (conv_id, _), record in unsplit_records.items():
        parts = [
            split_records[conv_id, part] for part in range(-(-record.n_messages // 64))
        ]
        messages = [
            message for part in parts for message in json.loads(part.json)["messages"]
        ]
        assert messages == json.loads(record.json)["messages"]
        assert [
            problem for part in parts for problem in part.problems
        ] == record.problems


def test_messages_differing_only_in_null_position_are_not_deduplicated(spark):
    rows = [make_text_message(1, 0, "x", None), make_text_message(1, 0, None, "x")]
    rows += [
        make_tool_call_message(1, 0, ("x", None, None)),
        make_tool_call_message(1, 0, (None, "x", None)),
    ]
    assert len(get_message_contents(records(spark, rows)[1, 0])) == 4


def test_nested_arrow_values_convert_exactly():
    rows = [
        [{"n": 2**62 + 1, "text": "ä", "inner": {"on": True}}, None],
        None,
        [],
        [{"n": None}],
    ]
    for array in (
        pa.array(rows),
        pa.array(rows * 2).slice(3),
        pa.array(rows).slice(0, 0),
    ):
        assert python_values(array) == array.to_pylist()


def test_empty_input(spark):
    assert records(spark, []) == {}


def test_topological_sort_breaks_ties_by_input_order():
    calls = [
        make_tool_call("d", "b", "c"),
        make_tool_call("c", "a"),
        make_tool_call("b"),
        make_tool_call("a"),
        make_tool_call("e", "earlier"),
    ]
    validated_calls = validate_calls(
        [dict(zip(("name", "id", "arguments"), call)) for call in calls], TOOLS
    )
    assert [call["id"] for call in validated_calls] == list("bacde")
    assert [call["needs"] for call in validated_calls] == [[], [], [], [], ["earlier"]]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"city": "x", "days": null, "units": ["C", 1.0]}', []),
        ('{"city": {"$ref": "a"}, "days": 7e0}', []),
        ('{"city": "", "days": true}', ["$.city minLength", "$.days type"]),
        ('{"days": 7.5}', ["$.city required", "$.days type", "$.days maximum"]),
        (
            '{"city": "x", "units": [true], "z": 0}',
            ["$.units[0] enum", "$.z unexpected"],
        ),
        ("[]", ["$ type"]),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert (
        list(
            tool_arguments.violations(
                tool_arguments.parse(arguments), LOOKUP_TOOL_SCHEMA
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "text",
    [None, "", "NaN", "1e999", '"\\ud800"', "[" * 5000 + "]" * 5000],
    ids=range(6),
)
def test_rejects_input_not_representable_as_canonical_json(text):
    with pytest.raises(ValueError):
        tool_arguments.parse(text)


def test_rejects_schema_with_unsupported_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        tool_arguments.require_supported_schema({"properties": {"a": {"oneOf": []}}})


def test_plain_conversations_round_trip(spark):
    turns_df = read_table(spark, shared_data_path("sf0.01"), "conversations")
    output_rows = (
        format_conversations(turns_df, {}).orderBy("conv_id", "part").collect()
    )
    parsed_messages = [
        (row.conv_id, message["role"], message["content"])
        for row in output_rows
        for message in json.loads(row.json)["messages"]
    ]
    input_rows = sorted(
        read_sample_rows("conversations", "sf0.01"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    assert parsed_messages == [
        (row["conv_id"], row["role"], row["text"]) for row in input_rows
    ]
