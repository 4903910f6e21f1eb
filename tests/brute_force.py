"""Sequential reference implementations for logic that cannot be expressed in SQL."""

import io
import json
import re
from collections import defaultdict
from collections.abc import Iterable
from contextlib import suppress
from datetime import timedelta
from decimal import Decimal

from tests.builders import PROTOCOL_EPOCH


def find_components(edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.append(component)
    return components


class _FrameReader(io.BytesIO):
    def exactly(self, num_bytes: int) -> bytes:
        if len(data := self.read(num_bytes)) < num_bytes:
            raise EOFError
        return data

    def number(self, width: int) -> int:
        return int.from_bytes(self.exactly(width))

    def name(self) -> str:
        return b"".join(iter(lambda: self.exactly(1), b"\0")).decode()

    def column_names(self) -> list[str]:
        return [
            (self.exactly(1), self.name(), self.exactly(8))[1]
            for _ in range(self.number(2))
        ]

    def cells(self) -> list[str | None]:
        return [
            self.exactly(self.number(4)).decode() if self.exactly(1) == b"t" else None
            for _ in range(self.number(2))
        ]


def _read_frame(frame: bytes, session: dict) -> dict | None:
    """Decode a frame, update the session state, and return any inserted or updated order."""
    reader = _FrameReader(frame)
    message_type = reader.exactly(1)
    if message_type == b"B":
        _, micros, _ = [reader.number(width) for width in (8, 8, 4)]
        session["committed"] = PROTOCOL_EPOCH + timedelta(microseconds=micros)
    elif message_type == b"R":
        relation_id = reader.number(4)
        _ = reader.name()
        table = reader.name()
        _ = reader.exactly(1)
        session[relation_id] = table, reader.column_names()
    elif message_type in (b"I", b"U"):
        table, columns = session.get(reader.number(4), (None, []))
        while reader.exactly(1) != b"N":
            reader.cells()
        values = reader.cells()
        return dict(zip(columns, values)) if table == "orders" else None
    return None


def expected_frame_observations(frames: list[dict]) -> list[tuple]:
    """Compute the expected output of `ingest_replication_frames` by decoding frames in order."""
    sessions, rows = defaultdict(dict), []
    for frame in sorted(frames, key=lambda frame: frame["frame_id"]):
        session = sessions[frame["session_id"]]
        data = frame["frame"]
        try:
            order = _read_frame(data, session)
        except EOFError:
            continue
        if order is None:
            continue
        committed_at = session.get("committed")
        received_at = frame["received_at"]
        observation = (
            "drasi",
            "unknown" if order.get("id") is None else order["id"],
            committed_at,
            received_at,
            committed_at and (received_at - committed_at) / timedelta(milliseconds=1),
            len(data),
            "INSERT" if data.startswith(b"I") else "UPDATE",
        )
        label = f" [{frame['run_label']}]" if frame["run_label"] else ""
        rows.append(
            (frame["frame_id"], False, *observation, f"drasi sink webhook{label}")
        )
        amount_match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)", order.get("amount") or ""
        )
        if (
            amount_match
            and Decimal(amount_match[0]) >= 500
            and order.get("status") in ("PAID", "SHIPPED")
        ):
            notes = f"drasi filtered [high-value-orders]{label}"
            rows.append((frame["frame_id"], True, *observation, notes))
    return rows


def json_object(text: str | None) -> dict | None:
    """Parse `text` as strict JSON. Return None if it is invalid or not an object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _iter_column_lists(
    transactions: list[dict], records: list[dict], frames: list[dict]
):
    for row in transactions:
        for change in (json_object(row["payload"]) or {}).get("change") or []:
            match change:
                case {
                    "schema": str(schema),
                    "table": str(table),
                    "columnnames": columns,
                }:
                    yield "wal_transactions", f"{schema}.{table}", row[
                        "received_at"
                    ], columns
    for row in records:
        message = json_object(row["record_value"]) or {}
        envelope = message.get("payload", message)
        if isinstance(envelope, dict) and isinstance(envelope.get("after"), dict):
            table = row["topic"].removeprefix("dbserver1.")
            yield "topic_records", table, row["received_at"], envelope["after"]
    for row in frames:
        reader = _FrameReader(row["frame"])
        with suppress(EOFError):
            if reader.exactly(5).startswith(b"R"):
                table, _ = f"{reader.name()}.{reader.name()}", reader.exactly(1)
                yield "replication_frames", table, row[
                    "received_at"
                ], reader.column_names()


def expected_schema_drift(*feeds: list[dict]) -> list[tuple]:
    """Compute the expected output of `feed_schema_drift` by scanning all schemas per column."""
    schemas_by_table, rows = defaultdict(list), []
    for feed, table, received_at, columns in _iter_column_lists(*feeds):
        if columns:
            schemas_by_table[feed, table].append((received_at, set(columns)))
    for key, schemas in schemas_by_table.items():
        for column in set().union(*(columns for _, columns in schemas)):
            seen_at = sorted(
                received_at for received_at, columns in schemas if column in columns
            )
            count_before = sum(received_at < seen_at[0] for received_at, _ in schemas)
            count_after = sum(received_at > seen_at[-1] for received_at, _ in schemas)
            rows.append(
                (
                    *key,
                    column,
                    len(seen_at),
                    seen_at[0],
                    seen_at[-1],
                    count_before,
                    count_after,
                )
            )
    return rows
