"""Tests for JSON message validation. All messages are synthetic and most are deliberately malformed."""

import json
import random

from changewake.sources.messages import with_json_object
from changewake.streaming.consumers import TopicConsumer, WalConsumer, WebhookConsumer
from tests.brute_force import json_object
from tests.builders import at, frame, table
from tests.compare import as_rows, assert_same_rows

TIMESTAMP_FIELD = '"timestamp": "2026-03-07 12:00:00+00"'


def decode_messages(spark, consumer, *messages: str):
    metadata = {
        "topic": "dbserver1.public.orders",
        "endpoint": "/events",
        "received_at": at(1),
    }
    rows = [metadata | {consumer.message_column: message} for message in messages]
    decoded_df = consumer.decode(table(spark, consumer.feed, rows))
    return decoded_df.selectExpr("coalesce(problem, source_event_id)")


def test_json_validation_matches_standard_parser(spark):
    rng = random.Random(0)
    valid_json = '{"a": "x\\u00e9", "b": [1.5e3, {"c": null}, true], "a": "y"}'
    texts = {valid_json[:length] for length in range(len(valid_json) + 1)}
    suffixes = [
        "}",
        "} junk",
        ',"x":2',
        ",{}",
        "]}",
        ",{}]}",
        '],"x":[{}',
        " \n",
        "{}",
        ",",
        "\0",
    ]
    texts |= {valid_json + suffix for suffix in suffixes} | {
        f"[{valid_json}]",
        "null",
        '{"a": NaN}',
        "{},",
    }
    for _ in range(4000):
        index = rng.randrange(len(valid_json))
        inserted = rng.choice([*'{}[]",:\\ 0-.eu\n/', ""])
        texts.add(
            valid_json[:index] + inserted + valid_json[index + rng.randrange(3) :]
        )
    parsed_df = with_json_object(
        frame(spark, "text string", [*zip(texts)]), "text", "a string"
    )
    result_df = parsed_df.selectExpr("text", "message IS NOT NULL", "message.a")
    for text, accepted, value in as_rows(result_df):
        expected = json_object(text)
        assert accepted == (expected is not None), text
        if accepted and isinstance(expected.get("a"), str):
            assert value == expected["a"], text


def test_rejects_trailing_text_after_json_object(spark):
    bodies = ['{"event_id":"1"}}', '{"event_id":"1"}} junk', '{"event_id":"1"},"x":2']
    assert_same_rows(
        decode_messages(spark, WebhookConsumer(), *bodies), [("not_json_object",)] * 3
    )
    assert_same_rows(
        decode_messages(spark, TopicConsumer(), '{"op":"c"}}'), [("not_json_object",)]
    )
    assert_same_rows(
        decode_messages(spark, WalConsumer(), f"{{{TIMESTAMP_FIELD}}}}}"),
        [("malformed_message",)],
    )


def test_duplicate_keys_use_last_value_at_every_depth(spark):
    element = '{"x": 1, "x": 2, "columnnames": ["id"], "columnvalues": [1], "columnvalues": [2]}'
    assert_same_rows(
        decode_messages(
            spark, WalConsumer(), f'{{{TIMESTAMP_FIELD}, "change": [{element}]}}'
        ),
        [("2",)],
    )
    envelope = '{"after": {"id": 1, "memo": {"k": 1, "k": 1}, "id": 3}}'
    messages = [
        envelope,
        f'{{"payload": null, "payload": {envelope}}}',
        '{"p\\u0061yload": null}',
    ]
    assert_same_rows(
        decode_messages(spark, TopicConsumer(), *messages),
        [("3",), ("3",), ("no_envelope",)],
    )


def test_very_long_value_does_not_drop_changes(spark):
    memo = "m" * 21_000_000
    changes = [
        {"columnnames": ["id", "memo"], "columnvalues": row}
        for row in ([1, memo], [2, ""])
    ]
    transaction = f'{{{TIMESTAMP_FIELD}, "change": {json.dumps(changes)}}}'
    assert_same_rows(
        decode_messages(spark, WalConsumer(), transaction), [("1",), ("2",)]
    )
    envelope = json.dumps({"payload": {"after": {"memo": memo, "id": 4}}})
    assert_same_rows(decode_messages(spark, TopicConsumer(), envelope), [("4",)])


def test_field_name_over_parser_limit_has_distinct_rejection_reason(spark):
    def make_message(name_length: int) -> str:
        fields = {"event_id": "unknown", "change": [{}], "n" * name_length: 1}
        return f"{{{TIMESTAMP_FIELD}, {json.dumps(fields)[1:]}"

    truncated_message = json.dumps({"memo": '": ' * 200_000})[:-2]
    for consumer, default_reason in (
        (WalConsumer(), "malformed_message"),
        (TopicConsumer(), "not_json_object"),
        (WebhookConsumer(), "not_json_object"),
    ):
        result_df = decode_messages(
            spark,
            consumer,
            make_message(50_000),
            make_message(50_001),
            truncated_message,
        )
        assert_same_rows(
            result_df, [("unknown",), ("name_too_long",), (default_reason,)]
        )
