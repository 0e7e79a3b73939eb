import json
import random

from pyspark.sql import functions as F

from ovenbook.llm.json_schema import parse_strict_json, violations
from ovenbook.llm.tool_calls import link_tool_calls
from ovenbook.operators.sequences import WINDOW_SETTING
from ovenbook.sources.literals import create_literal_df
from tests.tables import settings

# All chat turns and tools in this module are synthetic test data.
MESSAGE_SCHEMA = (
    "conv_id bigint, turn int, role string, text string, tool_call_id string, "
    "tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
)
TOOLS = [
    ("add", '{"type": "object", "properties": {"a": {"type": "number"}}}'),
    ("free", None),
    ("free", None),
]


def call(call_id, *depends_on, name="add", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def make_tool_call_message(turn, *calls, conv_id=1):
    return {"conv_id": conv_id, "turn": turn, "role": "assistant", "tool_calls": calls}


def result(turn, call_id, text="ok", conv_id=1):
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "tool",
        "tool_call_id": call_id,
        "text": text,
    }


def build_events_df(spark, messages):
    raw_df = create_literal_df(
        spark, [(json.dumps(message),) for message in messages], "json string"
    ).coalesce(2)
    messages_df = raw_df.select(
        F.inline(F.array(F.from_json("json", MESSAGE_SCHEMA))),
        "json",
        F.lit(1).alias("position"),
    )
    tools_df = create_literal_df(spark, TOOLS, "name string, parameters string")
    return link_tool_calls(messages_df, tools_df)


def collect_linked_events(spark, messages):
    return build_events_df(spark, messages).orderBy("conv_id", "position").collect()


def test_serializes_chat_to_canonical_json_in_dependency_order(spark):
    events = collect_linked_events(
        spark,
        [
            result(3, "first", '{ "z": 1, "sum": [3] }'),
            {"conv_id": 1, "turn": 0, "role": "user", "text": 'Add "é"\n'},
            make_tool_call_message(
                1,
                call("second", "first", "first"),
                call("first", arguments='{"b": {"y":1, "x":2}, "a": 1.50}'),
            ),
            result(2, "second", "3 apples"),
        ],
    )
    assert [(event.position, event.errors) for event in events] == [
        (position, []) for position in range(1, 7)
    ]
    assert [event.json for event in events] == [
        '{"content":"Add \\"é\\"\\n","role":"user","type":"message"}',
        '{"content":"","role":"assistant","type":"message"}',
        '{"arguments":{"a":1.5,"b":{"x":2,"y":1}},"depends_on":[],"id":"first","name":"add","type":"call"}',
        '{"content":{"sum":[3],"z":1},"id":"first","name":"add","type":"result"}',
        '{"arguments":{},"depends_on":["first"],"id":"second","name":"add","type":"call"}',
        '{"content":"3 apples","id":"second","name":"add","type":"result"}',
    ]


def test_reports_all_errors_without_dropping_events(spark):
    cases = [
        (call("a", name="nothing"), ["unknown_tool"]),
        (call("b", arguments='{"a": "1"}'), ["$.a: type"]),
        (call("c", arguments="{} and more"), ["invalid_json"]),
        (call("d", name="free", arguments="[1]"), []),
        (call("e", "nowhere", None), ["unknown_dependency"]),
        (call("f", "late"), ["later_dependency"]),
        (call("a"), ["duplicate_id"]),
        (
            call(None, name=None, arguments=None),
            ["missing_id", "no_result", "unknown_tool", "invalid_json"],
        ),
        (call("g", "h"), ["dependency_cycle"]),
        (call("h", "g"), ["dependency_cycle"]),
    ]
    message = make_tool_call_message(1, None, *(tool_call for tool_call, _ in cases))
    valid_results = [result(2, call_id) for call_id in "abcdefgh"]
    invalid_results = [
        result(3, "b", "again"),
        result(4, "unasked"),
        result(5, None, None),
        result(0, "late", conv_id=2),
    ]
    events = collect_linked_events(
        spark,
        [
            message,
            message,
            *valid_results,
            *invalid_results,
            make_tool_call_message(6, call("late", "a")),
        ],
    )

    assert [event.errors for event in events if event.kind == "call"] == [
        *(errors for _, errors in cases),
        ["no_result"],
    ]
    assert [
        (event.call_id, *event.errors)
        for event in events
        if event.kind == "result" and event.errors
    ] == [
        ("b", "duplicate_result"),
        ("unasked", "no_call"),
        (None, "no_call"),
        ("late", "no_call"),
    ]
    assert (
        len(events) == 2 + 11 + 12 and '"raw_arguments":"{} and more"' in events[6].json
    )


def test_topologically_sorts_long_conversation_with_random_dependencies(
    spark, as_if_large
):
    rng = random.Random(1)
    messages = []
    dependencies = {}
    for turn in range(150):
        for call_id in (call_ids := [f"{turn}-{index}" for index in range(6)]):
            dependencies[call_id] = rng.sample(
                list(dependencies)[-8:], min(2, len(dependencies))
            )
        messages.append(
            make_tool_call_message(
                turn,
                *(
                    call(call_id, *dependencies[call_id])
                    for call_id in rng.sample(call_ids, 6)
                ),
                conv_id=None,
            )
        )
        messages += [
            result(rng.randrange(150), call_id, conv_id=None) for call_id in call_ids
        ]
    events = collect_linked_events(spark, [*messages, {"text": "x" * 2_000_000}])

    assert [event.position for event in events] == list(range(1, 150 * 13 + 2))
    assert len(events[0].json) > 2_000_000 and not any(event.errors for event in events)
    positions = {(event.kind, event.call_id): event.position for event in events}
    for call_id, dependency_ids in dependencies.items():
        assert positions["result", call_id] == positions["call", call_id] + 1
        assert all(
            positions["result", dependency_id] < positions["call", call_id]
            for dependency_id in dependency_ids
        )


def test_deduplicates_messages_in_long_and_short_conversations(spark):
    messages = []
    for conv_id, turns in ((1, 40), (2, 2)):
        messages += [
            make_tool_call_message(turn, call("same"), conv_id=conv_id)
            for turn in range(turns)
        ]
        messages += [result(turn, "same", str(turn), conv_id) for turn in range(turns)]
    with settings(spark, {WINDOW_SETTING: "50"}):
        events = collect_linked_events(spark, messages * 3)

    for conv_id, turns in ((1, 40), (2, 2)):
        first_turn = [("message", []), ("call", []), ("result", [])]
        duplicate_results = [("result", ["duplicate_result"])] * (turns - 1)
        duplicate_calls = [("message", []), ("call", ["duplicate_id"])] * (turns - 1)
        actual = [
            (event.position, (event.kind, event.errors))
            for event in events
            if event.conv_id == conv_id
        ]
        assert actual == list(
            enumerate(first_turn + duplicate_results + duplicate_calls, 1)
        )


def test_message_content_is_read_from_source_and_shuffled_once(spark, capsys):
    build_events_df(
        spark,
        [
            {"conv_id": 1, "role": "user", "text": "Hello"},
            make_tool_call_message(1, call("a")),
        ],
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "from_json" in plan


def test_empty_input_returns_no_events(spark):
    assert collect_linked_events(spark, []) == []


def test_validates_nested_schemas(spark):
    stop_schema = {
        "type": "object",
        "required": ["city"],
        "properties": {"city": {"type": "string", "minLength": 2}},
    }
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "seats": {"type": "integer", "minimum": 1, "maximum": 9},
            "cabin": {"enum": ["first", 2]},
            "note": {"type": ["string", "null"], "maxLength": 3},
            "stops": {
                "type": "array",
                "minItems": 1,
                "maxItems": 2,
                "items": stop_schema,
            },
        },
    }
    cases = {
        '{"seats": 9.0, "cabin": 2, "note": null, "stops": [{"city": "Ulm", "more": 1}]}': [],
        '{"seats": 0.5, "cabin": "2"}': [
            "$.cabin: enum",
            "$.seats: minimum",
            "$.seats: type",
        ],
        '{"seats": 10, "note": "long", "x": null}': [
            "$.note: maxLength",
            "$.seats: maximum",
            "$.x: not allowed",
        ],
        '{"seats": null, "note": true, "stops": []}': [
            "$.note: type",
            "$.seats: type",
            "$.stops: minItems",
        ],
        '{"stops": [{}, {"city": "A"}, 3]}': [
            "$.stops: maxItems",
            "$.stops[0].city: required",
            "$.stops[1].city: minLength",
            "$.stops[2]: type",
        ],
        "null": ["$: type"],
    }
    df = create_literal_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            df.select(
                "text",
                violations(parse_strict_json(F.col("text")), F.lit(json.dumps(schema))),
            ).collect()
        )
        == cases
    )


def test_strict_json_requires_exactly_one_valid_value(spark):
    texts = [
        "",
        " ",
        "1, 2",
        "1] x",
        '1, "x"]',
        "{} {}",
        '{"a": 1, "a": 2}',
        "{'a': 1}",
        "NaN",
        None,
    ]
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    assert df.filter(parse_strict_json(F.col("text")).isNotNull()).collect() == []
