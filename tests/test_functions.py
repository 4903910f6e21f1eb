"""Tests for column expressions on hand-picked values, using a non-UTC session time zone."""

import base64
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changewake.functions import numbers, text, times
from tests.builders import at, frame
from tests.compare import as_rows


@pytest.fixture
def check(strained):
    def check_cases(expression, cases: dict, schema: str = "value string"):
        df = frame(strained, schema, [(value,) for value in cases])
        assert dict(as_rows(df.select("*", expression(F.col(df.columns[0]))))) == cases

    return check_cases


def test_parse_time_text(check):
    valid_cases = {
        "2026-03-07 12:00:00": at(0),
        "2026-03-07T12:00:00.5Z": at(0.5),
        "2026-03-07 13:00:00.000001+01": at(0.000001),
        "2026-03-07T06:30:00-05:30": at(0),
        "2026/03/07 12:00:09": at(9),
        "07 Mar 2026 12:01:00": at(60),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
    }
    invalid_inputs = [
        None,
        "",
        "2026-03-07",
        "2026-02-29 12:00:00",
        "31 Apr 2026 12:00:00",
    ]
    invalid_inputs += [
        "2026-03-07 24:00:00",
        "2026-03-07 12:00:00\n",
        "2026-03-07 12:00:00 UTC",
    ]
    check(times.parse_time_text, valid_cases | dict.fromkeys(invalid_inputs))


def test_epoch_millis(check):
    cases = {"1772884800001": at(0.001), "0": datetime(1970, 1, 1, tzinfo=UTC)}
    check(times.from_epoch_millis, cases | dict.fromkeys([None, "1.5", "x", "9" * 18]))


def test_bucket_start_handles_timestamps_before_origin(check):
    cases = {at(1): at(1), at(7.999999): at(1), at(8): at(8), at(0.5): at(-6)}
    check(
        lambda value: times.bucket_start(value, 7, F.lit(at(1))),
        cases,
        "value timestamp",
    )


def test_utc_date(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    cases = {at(43_200): date(2026, 3, 8), before_epoch: date(1969, 12, 31)}
    check(times.utc_date, cases, "value timestamp")


def test_latency_rounds_half_away_from_zero(check):
    cases = {1.005: 1.01, -2.675: -2.68, 2.6749999999: 2.68, 2.674999: 2.67, None: None}
    check(numbers.round_latency, cases, "value double")


def test_log_position(check):
    cases = {"0/0": 0, "1/a": 2**32 + 10, "7FFFFFFF/FFFFFFFF": 2**63 - 1, None: None}
    check(numbers.log_position, cases)


def test_readable_size(check):
    cases = {
        0: "0 bytes",
        10_239: "10239 bytes",
        10_240: "10 kB",
        -10_752: "-11 kB",
        None: None,
    }
    cases |= {10_485_247: "10239 kB", 10_485_248: "10 MB", 2**63 - 1: "8192 PB"}
    check(numbers.readable_size, cases, "value bigint")


def test_amount_from_base64(check):
    def encode_cents(cents: int, num_bytes: int) -> str:
        return base64.b64encode(cents.to_bytes(num_bytes, signed=True)).decode()

    in_range = [
        (0, 1),
        (127, 1),
        (128, 2),
        (-1, 1),
        (-129, 2),
        (10**12 - 1, 6),
        (5, 12),
        (-5, 12),
    ]
    cases = {
        encode_cents(cents, num_bytes): Decimal(cents) / 100
        for cents, num_bytes in in_range
    }
    out_of_range = [
        encode_cents(10**12, 6),
        encode_cents(2**64 + 5, 9),
        encode_cents(2**64 - 1, 9),
    ]
    check(
        numbers.amount_from_base64,
        cases | dict.fromkeys([None, "", "n/a!", *out_of_range]),
    )


def test_extracts_tags_from_notes(check):
    cases = {
        "drasi filtered [q]": ["q", None],
        "drasi filtered [q] [r 1]": ["q", "r 1"],
        "drasi filtered [q] [q]": ["q", "q"],
        "sink [a] [b]": [None, "b"],
        "sink []": [None, None],
        "sink [b] ": [None, None],
        None: [None, None],
    }
    check(
        lambda notes: F.array(
            text.extract_query_tag(notes), text.extract_run_label(notes)
        ),
        cases,
    )


def test_operation_normalization_ignores_only_ascii_case(check):
    cases = {"R": "insert", "Update": "update", "d": "delete"}
    cases |= dict.fromkeys(["İNSERT", "inſert", "c ", None], "unknown")
    check(text.normalized_operation, cases)


def test_metric_labels_require_exact_name_match(check):
    cases = {'cpu="0",mode="idle"': "idle", 'mode=""': "", 'mode="a,b"': "a,b"}
    cases |= {
        r'note="a \"b\"",mode="idle"': "idle",
        r'path="c:\",mode="x\",cpu="0"': "x\\",
    }
    non_matching = ["", 'submode="x"', 'Mode="x"', 'note="a,mode=",b="c"']
    check(
        lambda _: text.extract_metric_label("mode"),
        cases | dict.fromkeys(non_matching),
        "labels string",
    )


def test_line_count(check):
    cases = {None: 0, "": 0, "a": 1, "a\n": 1, "a\r\nb": 2, "\r\r\n\n": 3, "a\x0bb": 1}
    check(text.line_count, cases)
