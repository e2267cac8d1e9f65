import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import parse_json

from tapeworks.llm.json_schemas import find_schema_violations
from tapeworks.llm.tool_calls import EVENT_ORDER_COLUMNS, link_tool_calls
from tests.llm.support import uses_python_udf, with_colliding_columns

# All tools and chat turns in this module are synthetic test data.
TOOLS = {
    "any": {},
    "weather": {
        "type": "object",
        "properties": {"city": {"type": "string"}},
        "required": ["city"],
    },
}
MESSAGES = """conv_id long, turn long, role string, text string,
    tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string"""


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def answer(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def make_dependent_call(call_id, *dependency_ids):
    return (
        call_id,
        "any",
        json.dumps([f"{{{{{dep_id}}}}}" for dep_id in dependency_ids]),
    )


def link(spark, rows):
    events_df = link_tool_calls(
        with_colliding_columns(spark.createDataFrame(rows, MESSAGES)), TOOLS
    )
    assert not uses_python_udf(events_df)
    return events_df.orderBy("conv_id", *EVENT_ORDER_COLUMNS).collect()


def test_serializes_chat_to_canonical_json_with_each_result_after_its_call(spark):
    arguments = '{ "z": {"b": 1.50, "a": [null, "é"]},\n "city": "{{where}}" }'
    rows = [
        answer(1, 2, "sky", "rain"),
        answer(1, 3, "where", "Oslo"),
        make_tool_call_message(
            1, 1, ("sky", "weather", arguments), ("where", "any", "{}")
        ),
        (1, 0, "user", "Coat?" * 200_000, None, None),
    ]
    events = link(spark, rows + rows)
    assert [event.json for event in events] == [
        '{"content":"' + "Coat?" * 200_000 + '","role":"user","type":"message"}',
        '{"role":"assistant","type":"message"}',
        '{"arguments":{},"id":"where","name":"any","type":"call"}',
        '{"content":"Oslo","id":"where","name":"any","type":"result"}',
        '{"arguments":{"city":"{{where}}","z":{"a":[null,"é"],"b":1.5}},'
        '"id":"sky","name":"weather","type":"call"}',
        '{"content":"rain","id":"sky","name":"weather","type":"result"}',
    ]
    assert not any(event.problems for event in events)


def test_reports_all_validation_errors_without_dropping_events(strained):
    rows = [
        make_tool_call_message(
            1,
            1,
            make_dependent_call("a", "b"),
            make_dependent_call("b", "a"),
            make_dependent_call("c", "later"),
        ),
        make_tool_call_message(
            1,
            5,
            make_dependent_call("later", "c"),
            make_dependent_call("a"),
            (None, None, None),
            None,
        ),
        *(answer(1, 2, call_id) for call_id in ("a", "b", "c", "later", "stray", None)),
        answer(1, 7, "c", "again"),
        make_tool_call_message(
            None, None, ("a", "weather", '{"city": 4}'), ("b", "weather", "{oops")
        ),
        answer(None, 1, "a"),
        answer(2, 1, "a"),
        (None, None, None, None, None, None),
    ]
    events = link(strained, rows)
    errors = [
        (event.conv_id, event.kind, event.call_id, event.problems)
        for event in events
        if event.problems
    ]
    null_call_errors = [
        "missing_id",
        "no_result",
        "unknown_tool",
        "malformed_arguments",
    ]
    expected = [
        (None, "call", "a", ["$.city: type"]),
        (None, "call", "b", ["no_result", "malformed_arguments"]),
        (1, "call", "a", ["cyclic"]),
        (1, "call", "b", ["cyclic"]),
        (1, "call", "c", ["unresolved_reference"]),
        (1, "call", "a", ["duplicate_id", "no_result"]),
        (1, "call", None, null_call_errors),
        (1, "call", None, null_call_errors),
        (1, "result", "later", ["early_result"]),
        (1, "result", "stray", ["no_call"]),
        (1, "result", None, ["no_call"]),
        (1, "result", "c", ["duplicate_result"]),
        (2, "result", "a", ["no_call"]),
    ]
    assert sorted(errors, key=repr) == sorted(expected, key=repr)
    assert len(events) == len(rows) + 9


def test_calls_are_topologically_sorted(spark):
    rng, graphs, rows = random.Random(1), [], []
    for conv_id in range(30):
        call_ids = [f"c{i}" for i in range(conv_id + 1)]
        graph = {
            call_id: rng.sample(call_ids[:i], min(i, 2))
            for i, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        graphs.append(graph)
        rows.append(
            make_tool_call_message(
                conv_id,
                0,
                *(
                    make_dependent_call(call_id, *graph[call_id])
                    for call_id in call_ids
                ),
            )
        )
    steps = {(event.conv_id, event.call_id): event.step for event in link(spark, rows)}
    for conv_id, graph in enumerate(graphs):
        for call_id, dependency_ids in graph.items():
            assert all(
                steps[conv_id, dep_id] < steps[conv_id, call_id]
                for dep_id in dependency_ids
            )


def random_chats(rng):
    """Yield random messages from a small ID pool, so call IDs are often unmatched, reused or answered twice."""
    call_ids = list("abcdef")
    for conv_id in (None, *range(20)):
        for turn in range(12):
            call_id, dep_id = rng.sample(call_ids, 2)
            yield rng.choice(
                [
                    make_tool_call_message(conv_id, turn, make_dependent_call(call_id)),
                    make_tool_call_message(
                        conv_id, turn, make_dependent_call(call_id, dep_id)
                    ),
                    answer(conv_id, turn, call_id),
                    (conv_id, turn, "user", "Go on.", None, None),
                ]
            )


def reference_link_events(rows):
    """Yield the expected events.

    Assumes distinct rows in turn order, with one row per turn and at most one call per row.
    """
    call_turns, result_turns = {}, {}
    for conv_id, turn, role, _, calls, call_id in rows:
        if calls:
            call_turns.setdefault((conv_id, calls[0][0]), turn)
        if role == "tool":
            result_turns.setdefault((conv_id, call_id), turn)
    for conv_id, turn, role, _, calls, call_id in rows:
        if role == "tool":
            call_turn = call_turns.get((conv_id, call_id))
            is_first = result_turns[conv_id, call_id] == turn
            errors = {
                "no_call": call_turn is None,
                "duplicate_result": not is_first,
                "early_result": call_turn is not None and turn < call_turn,
            }
            event_turn = call_turn if is_first and call_turn is not None else turn
            yield conv_id, event_turn, "result", call_id, *filter(errors.get, errors)
            continue
        yield conv_id, turn, "message", None
        for current_id, _, arguments in calls or []:
            dependency_turns = [
                call_turns.get((conv_id, ref.strip("{}")))
                for ref in json.loads(arguments)
            ]
            is_duplicate = call_turns[conv_id, current_id] != turn
            errors = {
                "duplicate_id": is_duplicate,
                "no_result": is_duplicate or (conv_id, current_id) not in result_turns,
                "unresolved_reference": any(
                    dep_turn is None or dep_turn > turn for dep_turn in dependency_turns
                ),
            }
            yield conv_id, turn, "call", current_id, *filter(errors.get, errors)


@pytest.mark.parametrize(
    "session, n_copies", [("spark", 0), ("spark", 90), ("strained", 90)]
)
def test_random_chats_match_reference_regardless_of_query_plan(
    request, session, n_copies
):
    rng = random.Random(2)
    rows = list(random_chats(rng))
    events = link(
        request.getfixturevalue(session), rows + rng.choices(rows, k=n_copies)
    )
    actual = Counter(
        (event.conv_id, event.turn, event.kind, event.call_id, *event.problems)
        for event in events
    )
    assert actual == Counter(reference_link_events(rows))


def test_empty_input_returns_no_events(spark):
    assert link(spark, []) == []


def test_validates_json_schema_at_every_nesting_level(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 5},
            "tag": {"type": ["string", "null"], "maxLength": 2, "pattern": "^x"},
            "rows": {
                "type": "array",
                "minItems": 1,
                "items": {"enum": [1, {"b": 1, "a": "é"}]},
            },
        },
    }
    cases = {
        '{"n": 5.0, "tag": null, "rows": [1, {"a": "é", "b": 1}]}': [],
        '{"n": null}': ["$.n: type"],
        '{"n": "9", "tag": "abc"}': ["$.n: type", "$.tag: maxLength", "$.tag: pattern"],
        '{"n": 0.5, "rows": []}': ["$.n: type", "$.n: minimum", "$.rows: minItems"],
        '{"x": 1, "rows": [2, 3]}': [
            "$.n: required",
            "$: additionalProperties",
            "$.rows[]: enum",
        ],
        "[]": ["$: type"],
    }
    json_df = spark.createDataFrame([[text] for text in cases], "text string")
    assert (
        dict(
            json_df.select(
                "text", find_schema_violations(parse_json("text"), schema)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(parse_json("text"), {"oneOf": []})
