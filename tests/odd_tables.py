"""Generate small input tables of edge cases that still satisfy their schemas and keys.

Values are drawn from short lists, so ties, boundary values, collisions and hot keys are common.
All names, addresses and corrupted messages are synthetic test data.
"""

import base64
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.builders import at, build_begin_frame, build_relation_frame, build_row_frame

MISSING = object()

STATUSES = ["NEW", "PAID", "SHIPPED", "CANCELLED"]
EDGE_CASE_STATUSES = [
    *STATUSES,
    "PAID",
    "PAID",
    "SHIPPED",
    "paid",
    "SHIPPED ",
    "it's \\ ${x}",
    "",
    None,
]
AMOUNTS = ["0.01", "199.99", "200", "499.99", "500", "500.01", "9999999999.99"]
CUSTOMER_IDS = ["c1", "c1", "c1", "c2", "C2", "c3", "c4", "guest", "", "空"]
APPROACHES = ["wal2json", "debezium", "drasi"]
RUN_LABELS = [None, "", "r1", "unfiltered-retry"]
VALID_TIMESTAMP_STRINGS = [
    "2026-03-07 12:00:01.5+00",
    "2026-03-07T12:00:02.123456Z",
    "2026-03-07T17:30:03+05:30",
    "2026-03-07 05:00:04.25-07",
    "2026-03-08T02:30:00",
    "2026/03/07 12:00:05",
    "07 Mar 2026 12:00:06",
]
INVALID_TIMESTAMP_STRINGS = [
    "",
    "soon",
    "2026-02-30 12:00:00",
    "2026-03-07",
    "2026-03-07 12:00:00.1234567",
]


class FuzzRandom(random.Random):
    def one_of(self, *choices):
        return self.choice(choices)

    def maybe(self, value, alternative=None):
        return alternative if self.random() < 0.12 else value

    def moment(self) -> datetime:
        """Return a timestamp on or near a 5-second boundary, from bursts spread over a few days."""
        burst_offset = self.one_of(0, 0, 0, 3_600, 86_400, 2 * 86_400)
        return at(
            burst_offset
            + 5 * self.randrange(16)
            + self.one_of(0, 0, -1e-6, 1e-6, 0.0004, 2.5)
        )

    def order_id(self) -> int:
        return self.one_of(7, self.randrange(6), self.randrange(60))

    def positions(self, count: int) -> list[int]:
        """Return strictly increasing integers, in dense runs separated by large gaps."""
        position, positions = -5, []
        for _ in range(count):
            position += self.one_of(1, 1, 1, 2, 10**12)
            positions.append(position)
        return positions

    def time_text(self):
        return self.choice(
            [
                *VALID_TIMESTAMP_STRINGS,
                *VALID_TIMESTAMP_STRINGS,
                *INVALID_TIMESTAMP_STRINGS,
                None,
                MISSING,
            ]
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.sample(rows, len(rows) // 8)
            + [self.choice(rows)] * (len(rows) // 3)
        )
        self.shuffle(rows)
        return rows

    def message(self, document: dict) -> str:
        text = json.dumps(document, ensure_ascii=self.one_of(True, False))
        truncated = text[: self.randrange(len(text))]
        malformed_messages = [
            truncated,
            text[:-1],
            text + " x",
            f"[{text}]",
            "null",
            "7",
        ]
        return self.maybe(
            self.one_of(text, text, f" {text}\n"), self.choice(malformed_messages)
        )


def _members(**members) -> dict:
    return {name: value for name, value in members.items() if value is not MISSING}


def _order(rng: FuzzRandom) -> dict:
    return {
        "customer_id": rng.choice(CUSTOMER_IDS),
        "amount": Decimal(rng.choice(AMOUNTS)),
        "currency": rng.one_of("USD", "USD", "EUR"),
        "status": rng.choice(STATUSES),
        "created_at": rng.moment(),
        "updated_at": rng.moment(),
    }


def _generate_customer(rng: FuzzRandom, external_id: str) -> dict:
    return {
        "external_customer_id": external_id,
        "email": f"{external_id}@shop.invalid",
        "full_name": rng.one_of("Made Up", ""),
        "tier": rng.one_of("STANDARD", "PREMIUM", "VIP", "VIP"),
        "created_at": rng.moment(),
        "updated_at": rng.moment(),
    }


def _generate_row_changes(rng: FuzzRandom) -> list[dict]:
    rows, order_image = [], _order(rng)
    for index, seq in enumerate(rng.positions(300)):
        tables = (
            ["public.orders"] * 9 + ["public.customers"] * 3 + ["archive.orders", ""]
        )
        table_name = rng.choice(tables)
        op = rng.one_of("insert", "insert", "update", "update", "update", "delete")
        op = rng.maybe(op, rng.one_of(op, "r", "DELETE", ""))
        if rng.random() < 0.7:
            order_image = _order(rng) | {"status": rng.choice(EDGE_CASE_STATUSES)}
            order_image["amount"] = rng.maybe(
                order_image["amount"], Decimal(rng.one_of(0, -3))
            )
            order_image = {
                field: rng.maybe(value) for field, value in order_image.items()
            }
        customer_image = _generate_customer(
            rng, rng.choice([*CUSTOMER_IDS, f"new{index % 5}", f"new{index}"])
        )
        customer_image["tier"] = rng.maybe(customer_image["tier"], "vip")
        customer_image = {
            field: rng.maybe(value) for field, value in customer_image.items()
        }
        has_image = rng.maybe(op != "delete", op == "delete")
        rows.append(
            {
                "seq": seq,
                "txn_id": rng.one_of(index // 2, index // 2, 1000 - index),
                "table_name": table_name,
                "op": op,
                "row_id": rng.order_id(),
                "commit_ts": rng.moment(),
                "received_at": rng.moment(),
                "order_row": (
                    order_image if has_image and table_name.endswith("orders") else None
                ),
                "customer_row": (
                    customer_image
                    if has_image and table_name.endswith("customers")
                    else None
                ),
            }
        )
    return rng.with_repeats(rows)


def _generate_events(rng: FuzzRandom, changes: list[dict]) -> list[dict]:
    notes = [
        *[
            "custom logical consumer",
            "debezium kafka consumer [r1]",
            "drasi sink webhook",
        ]
        * 2,
        *[
            "drasi filtered [high-value-orders]",
            "drasi filtered [high-value-orders] [r1]",
        ],
        *[
            "drasi filtered [a][a]",
            "drasi filtered []",
            "drasi filtered",
            "x [unfiltered]",
        ],
        *["x [[r2]", "x [r2]]", "x [r2]\n", " drasi filtered [q]", "", None],
    ]
    rows = []
    for event_id in rng.positions(700):
        source_change = rng.choice(changes)
        delay = timedelta(
            seconds=rng.one_of(0, 0.01, 0.01, -1, 5, 10, 10.000001, 4_000)
        )
        commit_ts = source_change["commit_ts"] + timedelta(
            microseconds=rng.one_of(0, 0, 0, 300, 1_000)
        )
        latency_ms = rng.one_of(
            12.345, 12.3451, 12.3452, 0.0, -0.0, -2.675, 1e9, rng.uniform(1, 99)
        )
        rows.append(
            {
                "id": event_id,
                "run_id": rng.one_of(
                    None, None, "gone", "", f"run{rng.randrange(12)}", "run1"
                ),
                "approach": rng.maybe(
                    rng.choice(APPROACHES), rng.one_of("Drasi", "", "other")
                ),
                "source_event_id": rng.maybe(
                    str(source_change["row_id"]), rng.one_of("unknown", "07", "")
                ),
                "source_commit_ts": rng.maybe(commit_ts),
                "observed_at": source_change["commit_ts"] + delay,
                "latency_ms": rng.maybe(latency_ms),
                "payload_bytes": rng.one_of(None, 0, 300, 2**31 - 1),
                "operation": rng.one_of(
                    "insert", "c", "R", "UPDATE", "d", "DELETE", "u ", None
                ),
                "notes": rng.choice(notes),
            }
        )
    rows[5] |= {"approach": "poller", "latency_ms": None}
    rows[6] |= {"approach": "drasi-filtered", "latency_ms": 5.0}
    return rows


def _generate_runs(rng: FuzzRandom) -> list[dict]:
    rows = []
    for index in range(12):
        started_at = rng.one_of(at(0), at(0), rng.moment(), rng.moment())
        duration = timedelta(
            seconds=rng.one_of(0, -5, 20, 20.000001, 60, 3_700, 30_000)
        )
        rows.append(
            {
                "run_id": f"run{index}",
                "approach": rng.choice(APPROACHES),
                "stage": rng.one_of("warm-up", "baseline", "stress", "max"),
                "started_at": started_at,
                "ended_at": None if index == 3 else started_at + duration,
                "target_events": rng.one_of(None, 0, -1, 50),
            }
        )
    return rows


def _queries(rng: FuzzRandom) -> list[dict]:
    filters = [
        (None, None),
        ("500", ["PAID", "SHIPPED"]),
        ("200", None),
        ("-3", ["NEW", "PAID", "NEW", None]),
        (None, []),
        (None, ["", "it's \\ ${x}", "CANCELLED"]),
    ]
    query_ids = ["all", "high", "", "../up", "it's {a}", "空 *"]
    return [
        {
            "query_id": query_id,
            "registered_at": at(-1) if query_id == "high" else rng.moment(),
            "min_amount": min_amount and Decimal(min_amount),
            "statuses": statuses,
            "endpoint": rng.one_of(
                "/events", "/filtered-events", "/../a b/[c]", "", None
            ),
        }
        for query_id, (min_amount, statuses) in zip(query_ids, filters)
    ]


def _generate_wal_element(rng: FuzzRandom):
    amount = rng.one_of(20.5, 500, "12.30", "n/a", None, 1e15)
    columns = [
        ("id", rng.maybe(rng.order_id(), rng.one_of(None, "x"))),
        ("amount", amount),
    ]
    columns += [
        ("status", rng.choice(EDGE_CASE_STATUSES)),
        ("currency", "USD"),
        ("customer_id", "空"),
    ]
    columns += rng.maybe([], [("id", 99), ("status", "NEW")])
    rng.shuffle(columns)
    names, values = map(list, zip(*columns))
    element = _members(
        kind=rng.one_of(
            *["insert"] * 2, *["update"] * 2, "delete", "message", None, MISSING
        ),
        columnnames=rng.maybe(names, rng.one_of(names[:2], [], MISSING)),
        columnvalues=rng.maybe(values, rng.one_of(values[:2], None, MISSING)),
        oldkeys=rng.maybe({"keyvalues": rng.maybe([rng.order_id()], [])}, MISSING),
    )
    return rng.maybe(element, rng.one_of(element, {}, None, 5))


def _generate_wal_transactions(rng: FuzzRandom) -> list[dict]:
    rows = {}
    for lsn in rng.positions(90):
        elements = [
            _generate_wal_element(rng) for _ in range(rng.one_of(0, 1, 1, 2, 6))
        ]
        change_field = rng.maybe(elements, rng.one_of(None, MISSING, "none"))
        document = _members(timestamp=rng.time_text(), change=change_field)
        for received_at in [rng.moment() for _ in range(rng.one_of(1, 1, 1, 3))]:
            delivery = {
                "run_label": rng.choice(RUN_LABELS),
                "payload": rng.message(document),
            }
            rows[lsn, received_at] = {"lsn": lsn, "received_at": received_at} | delivery
    return list(rows.values())


def _generate_envelope(rng: FuzzRandom) -> dict:
    cents = rng.one_of(0, 127, 128, 50_000, -1, -129, 10**12 - 1, 10**12)
    encoded_amount = base64.b64encode(
        cents.to_bytes(cents.bit_length() // 8 + 1, signed=True)
    ).decode()
    source_ts_ms = int(rng.moment().timestamp() * 1000)
    after = _members(
        id=rng.maybe(rng.order_id(), rng.one_of(0, "0", "", None, MISSING)),
        customer_id=rng.maybe(rng.choice(CUSTOMER_IDS)),
        amount=rng.maybe(encoded_amount, rng.one_of(None, "", "n/a!")),
        currency=rng.maybe("USD", MISSING),
        status=rng.choice(EDGE_CASE_STATUSES),
        created_at=rng.time_text(),
        updated_at=rng.time_text(),
        memo=rng.maybe(MISSING, 'added "payload": later'),
    )
    source = _members(
        ts_ms=rng.maybe(source_ts_ms), lsn=rng.maybe(rng.randrange(25), MISSING)
    )
    envelope = _members(
        before=rng.maybe({"id": rng.order_id()}),
        after=rng.maybe(after, rng.one_of(None, MISSING, 5)),
        source=rng.maybe(source, MISSING),
        op=rng.one_of("c", "c", "r", "u", "u", "d", "d", "t", None, MISSING),
        ts_ms=rng.maybe(
            source_ts_ms + rng.randrange(-3, 9), rng.one_of(0, None, MISSING)
        ),
    )
    wrapped_envelope = {"schema": {"type": "struct"}, "payload": envelope}
    well_formed_envelope = rng.one_of(envelope, wrapped_envelope)
    return rng.maybe(
        well_formed_envelope, envelope | {"payload": rng.one_of(None, 5, {})}
    )


def _generate_topic_records(rng: FuzzRandom) -> list[dict]:
    rows = {}
    for _ in range(260):
        topic = rng.maybe("dbserver1.public.orders", "dbserver1.public.customers")
        key = (
            topic,
            rng.one_of(0, 0, 1),
            rng.maybe(rng.randrange(150), 10**10),
            rng.moment(),
        )
        rows[key] = dict(
            zip(["topic", "partition_no", "record_offset", "received_at"], key)
        ) | {
            "broker_ts": rng.moment(),
            "run_label": rng.choice(RUN_LABELS),
            "record_value": rng.maybe(rng.message(_generate_envelope(rng))),
        }
    return list(rows.values())


def _generate_webhook_requests(rng: FuzzRandom) -> list[dict]:
    rows = []
    for request_id in range(200):
        edge_case_size = rng.one_of("12", 12.5, 12.0, 2**31, True, [])
        body = _members(
            event_id=rng.maybe(
                rng.one_of("7", "", "空"), rng.one_of(7, None, MISSING, {})
            ),
            source_commit_ts=rng.maybe(rng.time_text(), rng.one_of(1772884800, None)),
            operation=rng.maybe(rng.one_of("INSERT", "", None, MISSING), False),
            query_id=rng.one_of(
                "high-value-orders", "q", "", None, MISSING, rng.maybe("q", 3)
            ),
            payload_bytes=rng.one_of(
                MISSING, None, 0, 2**31 - 1, -(2**31), edge_case_size
            ),
            extra=rng.maybe(MISSING, {"event_id": 1}),
        )
        rows.append(
            {
                "request_id": request_id,
                "received_at": rng.moment(),
                "endpoint": rng.maybe(
                    rng.one_of("/events", "/filtered-events"), "/Events"
                ),
                "body": rng.maybe(rng.message(body)),
            }
        )
    return rows


def _generate_frame(rng: FuzzRandom) -> bytes:
    relation_id = rng.one_of(10, 10, 10, 2**32 - 1, 0)
    amount = rng.one_of(
        "500", "500.", "+0500.00", "1999.5", "499.99999999999999999999", "-600"
    )
    amount = rng.maybe(amount, rng.one_of("NaN", "n/a", "6e2", " 600", "", None))
    values = [
        rng.maybe(str(rng.order_id())),
        amount,
        rng.choice(EDGE_CASE_STATUSES),
        "Nt\0空" * 70,
    ]
    values = rng.maybe(values, values[: rng.randrange(4)])
    columns = rng.one_of(
        ["id", "amount", "status"],
        ["id", "amount", "status", "mémo", "added"],
        ["id", "amount", "status", "id"],
        rng.one_of(["amount", "id"], []),
    )
    table_name = rng.one_of(
        "orders", "orders", "orders", "orders", "Orders", "customers"
    )
    full_frame = rng.one_of(
        build_begin_frame(rng.moment()),
        build_relation_frame(
            relation_id, table_name, columns, rng.one_of("public", "archive", "")
        ),
        build_row_frame("I", relation_id, values),
        build_row_frame("I", relation_id, values) + b"trailing",
        build_row_frame(
            "U", relation_id, values, rng.one_of(None, ["1"], ["1", "900", "PAID"])
        ),
        build_row_frame("U", relation_id, ["3", None, "PAID"]).replace(b"nt", b"ut"),
        rng.one_of(
            build_row_frame("D", relation_id, None, ["1"]),
            b"C" + bytes(25),
            b"O",
            b"\xff\x00",
        ),
    )
    return rng.maybe(
        full_frame, full_frame[: rng.one_of(-1, rng.randrange(len(full_frame)))]
    )


def _generate_replication_frames(rng: FuzzRandom) -> list[dict]:
    return [
        {
            "frame_id": frame_id,
            "session_id": rng.one_of(1, 1, 1, 2, rng.randrange(8)),
            "received_at": rng.moment(),
            "run_label": rng.choice(RUN_LABELS),
            "frame": _generate_frame(rng),
        }
        for frame_id in rng.positions(600)
    ]


def _generate_metric_samples(rng: FuzzRandom) -> list[dict]:
    series = [
        *[("node_cpu_seconds_total", 'cpu="0",mode="idle"')] * 4,
        ("node_cpu_seconds_total", 'mode="idle",cpu="1"'),
        ("node_cpu_seconds_total", 'cpu="",submode="idle",Mode="idle"'),
        ("node_network_receive_bytes_total", 'device="lo"'),
        ("node_network_receive_bytes_total", 'note="a,b=c",device="lowpan0"'),
        ("node_network_transmit_bytes_total", ""),
        ("pg_stat_database_xact_commit", 'datname="shop",device="lo"'),
        *[(f"node_memory_Mem{kind}_bytes", "") for kind in ("Total", "Available")] * 2,
        ("", ""),
        ("a/b=c %", ""),
    ]
    rows = {}
    for _ in range(600):
        key = *rng.choice(series), rng.one_of("a", "a", "b"), rng.moment()
        value = rng.maybe(
            float(rng.randrange(9)), rng.one_of(None, float("nan"), float("-inf"))
        )
        rows[key] = dict(
            zip(["metric", "labels", "host", "scraped_at"], key), sample_value=value
        )
    return rng.with_repeats(list(rows.values()))


def _generate_slot_snapshots(rng: FuzzRandom) -> list[dict]:
    def format_lsn(offset: int) -> str:
        text = f"{offset >> 32:X}/{offset & 0xFFFFFFFF:X}"
        return rng.maybe(text, text.lower())

    lags = [0, -10_240, 10_239, 10_240, 10_485_247, 10_485_248, 2**31, 2**31 + 1, 2**45]
    slot_names = [
        *(f"{approach}_slot" for approach in APPROACHES),
        "drasi_slot_old",
        "flat",
    ]
    poll_times_by_host = {
        host: [rng.moment() for _ in range(30)] for host in ("a", "b", "c", "d")
    }
    rows = {}
    for host, poll_times in poll_times_by_host.items():
        for taken_at in poll_times if host == "a" else poll_times[:6]:
            current_lsn = rng.one_of(2**46, 2**62) + rng.randrange(2**33)
            for slot_name in rng.sample(slot_names, 4):
                stages = (
                    "restart",
                    "confirmed_flush",
                    "sent",
                    "write",
                    "flush",
                    "replay",
                )
                stage_lsns = {
                    f"{stage}_lsn": rng.maybe(
                        format_lsn(current_lsn - rng.choice(lags))
                    )
                    for stage in stages
                }
                if slot_name == "flat":
                    stage_lsns["restart_lsn"] = format_lsn(current_lsn - 77)
                rows[host, slot_name, taken_at] = stage_lsns | {
                    "taken_at": taken_at,
                    "host": host,
                    "slot_name": slot_name,
                    "plugin": rng.maybe("pgoutput"),
                    "slot_type": "logical",
                    "active": rng.one_of(True, False),
                    "current_lsn": format_lsn(current_lsn),
                    "sender": rng.one_of(
                        None, {}, stage_lsns | {"pid": 1, "state": "streaming"}
                    ),
                }
    return rng.with_repeats(list(rows.values()))


def _generate_documents(rng: FuzzRandom) -> list[dict]:
    texts = [None, "", "a", "\n", "a\r\nb", "a\r\r\n\n", "a\rb\r", "空\x0b b\n\nc"]
    sources = ["web", "Web", "", "drasi", None]
    return [
        {"doc_id": doc_id, "text": rng.choice(texts), "source": rng.choice(sources)}
        for doc_id in range(40)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = FuzzRandom(seed)
    changes = _generate_row_changes(rng)
    snapshot_customer_ids = ["c1", "c2", "c3", ""]
    return {
        "order_snapshot": [{"id": n} | _order(rng) for n in [*range(0, 70, 3), 7]],
        "customer_snapshot": [
            {"id": n} | _generate_customer(rng, external_id)
            for n, external_id in enumerate(snapshot_customer_ids)
        ],
        "row_changes": changes,
        "benchmark_events": _generate_events(rng, changes),
        "benchmark_runs": _generate_runs(rng),
        "query_registry": _queries(rng),
        "wal_transactions": _generate_wal_transactions(rng),
        "topic_records": _generate_topic_records(rng),
        "webhook_requests": _generate_webhook_requests(rng),
        "replication_frames": _generate_replication_frames(rng),
        "metric_samples": _generate_metric_samples(rng),
        "slot_snapshots": _generate_slot_snapshots(rng),
        "documents": _generate_documents(rng),
    }
