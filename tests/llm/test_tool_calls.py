"""All conversations and tools in this module are synthetic test data."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from changewake.llm.json_schema import find_schema_violations
from changewake.llm.tool_calls import MESSAGE_SCHEMA, link_tool_calls, build_transcripts
from changewake.storage.scratch import materialize
from tests.llm.corpora import frame, find_python_operators, with_conflicting_columns

SCHEMA = {
    "type": "object",
    "properties": {
        "name": {"type": "string", "minLength": 2, "pattern": "^[a-z]+$"},
        "count": {"type": "integer", "minimum": 1, "maximum": 9},
        "unit": {"enum": ["kg", 5, None]},
        "rows": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["a.b"]},
        },
        "flags": {
            "type": ["object", "null"],
            "additionalProperties": {"type": "boolean"},
        },
    },
    "required": ["name"],
    "additionalProperties": False,
}
TOOLS = {"weigh": SCHEMA, "ping": {}}


def call(call_id, *depends_on, name="ping", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, None, list(calls)


def make_tool_result_turn(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, call_id


def test_reports_json_schema_violations(spark):
    cases = {
        '{"name":"ab","count":2.0,"unit":5,"rows":[{"a.b":null}],"flags":null}': [],
        '{"name":"ab","unit":null,"flags":{"x":true}}': [],
        '{"name":"A"}': ["$.name: minLength", "$.name: pattern"],
        '{"name":7,"count":"3","unit":"5"}': [
            "$.count: type",
            "$.name: type",
            "$.unit: enum",
        ],
        '{"name":null,"count":0.5}': [
            "$.count: minimum",
            "$.count: type",
            "$.name: type",
        ],
        '{"name":"ab","rows":[{},{},1]}': [
            "$.rows: maxItems",
            "$.rows[].a.b: required",
            "$.rows[]: type",
        ],
        '{"x":1,"flags":{"x":0}}': [
            "$.flags.*: type",
            "$.name: required",
            "$: additionalProperties",
        ],
        "[1]": ["$: type"],
        None: [],
    }
    texts_df = frame(spark, [(text,) for text in cases], "text string")
    violations = F.sort_array(find_schema_violations(F.parse_json("text"), SCHEMA))
    assert dict(texts_df.select("text", violations).collect()) == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.col("value"), {"items": {"oneOf": []}})


def test_transcript_is_canonical_json_in_dependency_order(spark):
    weigh_call = call(
        "b", "a", "a", name="weigh", arguments='{ "name": "\\u0061b",\n "count": 2.00 }'
    )
    rows = [(1, 0, "user", 'é "q"\n'), make_tool_call_turn(1, 1, weigh_call, call("a"))]
    rows += [
        make_tool_result_turn(1, 2, "b", "3 kg"),
        (1, 3, "user", ""),
        make_tool_result_turn(1, 4, "a"),
        rows[1],
    ]
    events_df = link_tool_calls(
        with_conflicting_columns(frame(spark, rows, MESSAGE_SCHEMA)), TOOLS
    )
    expected_messages = [
        {"role": "user", "content": 'é "q"\n'},
        {"role": "assistant"},
        {"role": "tool_call", "id": "a", "name": "ping", "arguments": {}},
        {"role": "tool", "tool_call_id": "a", "content": "ok"},
        {"role": "tool_call", "id": "b", "name": "weigh", "depends_on": ["a"]}
        | {"arguments": {"name": "ab", "count": 2}},
        {"role": "tool", "tool_call_id": "b", "content": "3 kg"},
        {"role": "user", "content": ""},
    ]
    expected_json = json.dumps(
        {"messages": expected_messages},
        sort_keys=True,
        separators=",:",
        ensure_ascii=False,
    )
    assert build_transcripts(events_df).collect() == [
        (1, 0, 0, 3, 2, 2, [], expected_json)
    ]
    assert not find_python_operators(build_transcripts(events_df))


def test_reports_all_validation_errors_without_dropping_events(strained):
    conversations = {
        1: [make_tool_call_turn(1, 0, call("a")), make_tool_result_turn(2, 1, "a")],
        3: [make_tool_call_turn(3, 0, call(None)), make_tool_result_turn(3, 1, None)],
        4: [
            make_tool_call_turn(4, 0, call("a", name="other", arguments='{"x":')),
            make_tool_result_turn(4, 1, "a"),
        ],
        5: [
            make_tool_call_turn(5, 0, call("a", "b"), call("b", "a")),
            make_tool_result_turn(5, 1, "a"),
            make_tool_result_turn(5, 1, "b"),
        ],
        6: [
            make_tool_call_turn(6, 0, call("a", "b")),
            make_tool_call_turn(6, 2, call("b", "a")),
        ]
        + [make_tool_result_turn(6, 3, "a"), make_tool_result_turn(6, 3, "b")],
        7: [
            make_tool_result_turn(7, 0, "a"),
            make_tool_call_turn(7, 1, call("a", name="weigh")),
        ],
        8: [
            row
            for turn in range(60)
            for row in (
                make_tool_call_turn(8, turn, call("a")),
                make_tool_result_turn(8, turn, "a"),
            )
        ],
        9: [(9, None, None, "long " * 400_000), make_tool_call_turn(9, None, None)],
        None: [
            make_tool_call_turn(None, 0, call("a", None)),
            make_tool_result_turn(None, 1, "a", None),
        ],
    }
    messages_df = frame(
        strained,
        [row for rows in conversations.values() for row in rows],
        MESSAGE_SCHEMA,
    )
    events_df = link_tool_calls(messages_df, TOOLS).cache()
    transcripts = build_transcripts(events_df).collect()
    null_field_problems = "malformed_arguments missing_id missing_result missing_role unknown_tool".split()
    assert {
        row.conv_id: (row.calls, row.results, row.problems) for row in transcripts
    } == {
        1: (1, 0, ["missing_result"]),
        2: (0, 1, ["orphan_result"]),
        3: (1, 1, ["missing_id", "missing_result", "orphan_result"]),
        4: (1, 1, ["malformed_arguments", "unknown_tool"]),
        5: (2, 2, ["cyclic_dependency"]),
        6: (2, 2, ["unknown_dependency"]),
        7: (1, 1, ["$.name: required", "early_result"]),
        8: (60, 60, ["repeated_id", "repeated_result"]),
        9: (1, 0, null_field_problems),
        None: (1, 1, []),
    }
    parts_df = build_transcripts(events_df.filter("conv_id = 8"), part_turns=20)
    part_sizes = parts_df.select("part", "calls", "results").collect()
    assert sorted(part_sizes) == [(0, 20, 20), (1, 20, 20), (2, 20, 20)]
    events_df.unpersist()


def test_splits_oversized_parts_into_bounded_sections(strained):
    rows = [(None, None, "user", f"stray {i}") for i in range(45)]
    rows += [(1, i % 3, "user", f"crowd {i}") for i in range(30)]
    rows += [
        make_tool_call_turn(1, 1, call("a")),
        make_tool_result_turn(1, 2, "a"),
        (2, 0, "user", "alone"),
    ]
    events_df = materialize(
        link_tool_calls(frame(strained, rows, MESSAGE_SCHEMA), TOOLS)
    ).rows
    sections_df = build_transcripts(events_df, section_events=20)
    section_sizes = {}
    messages_by_conv = defaultdict(list)
    for row in sections_df.orderBy("section").collect():
        section_sizes[row.conv_id, row.section] = row.messages + row.calls + row.results
        messages_by_conv[row.conv_id] += json.loads(row.json)["messages"]
    assert section_sizes == {
        (None, 0): 20,
        (None, 1): 20,
        (None, 2): 5,
        (1, 0): 20,
        (1, 1): 13,
        (2, 0): 1,
    }
    full_transcripts = build_transcripts(events_df).collect()
    assert messages_by_conv == {
        row.conv_id: json.loads(row.json)["messages"] for row in full_transcripts
    }
    assert not find_python_operators(sections_df)


def test_orders_random_dependencies_topologically(spark):
    rng, dependencies, rows = random.Random(0), {}, []
    for conv_id in range(20):
        calls = [
            call(str(n), *map(str, rng.sample(range(n), min(n, 2)))) for n in range(12)
        ]
        dependencies |= {
            (conv_id, tool_call["id"]): tool_call["depends_on"] for tool_call in calls
        }
        rows.append(make_tool_call_turn(conv_id, 0, *rng.sample(calls, len(calls))))
    events = (
        link_tool_calls(frame(spark, rows, MESSAGE_SCHEMA), TOOLS)
        .filter("kind = 'call'")
        .collect()
    )
    steps = {(event.conv_id, event.call_id): event.step for event in events}
    assert steps.keys() == dependencies.keys()
    assert {tuple(event.problems) for event in events} == {("missing_result",)}
    assert all(
        steps[key[0], dependency_id] < steps[key]
        for key in dependencies
        for dependency_id in dependencies[key]
    )


def test_empty_table(spark):
    assert (
        build_transcripts(
            link_tool_calls(frame(spark, [], MESSAGE_SCHEMA), {})
        ).collect()
        == []
    )
