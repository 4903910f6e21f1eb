"""Builders for small input tables and change feed messages."""

import struct
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changewake.sources.schemas import SCHEMAS

# Daylight saving time starts in North America the following night.
START_TIME = datetime(2026, 3, 7, 12, tzinfo=UTC)
PROTOCOL_EPOCH = datetime(2000, 1, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def build_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table `name`; omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows))


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_feed_file(feed_dir: Path, name: str, rows: Sequence[dict]) -> str:
    """Add a file to a feed directory atomically, so a running stream never reads a partial file."""
    feed_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(feed_dir.iterdir()))
    pq.write_table(build_arrow_table(name, rows), feed_dir / "_arriving")
    (feed_dir / "_arriving").rename(feed_dir / f"{file_index}.parquet")
    return str(feed_dir)


def order(amount: str | None = "100", status: str | None = "NEW", **fields) -> dict:
    defaults = {
        "customer_id": "c1",
        "currency": "USD",
        "created_at": START_TIME,
        "updated_at": START_TIME,
    }
    return defaults | {"amount": amount and Decimal(amount), "status": status} | fields


def change(
    seq: int, row_id: int, op: str = "update", image: dict | None = None, **fields
) -> dict:
    """Build a change event for an order, committed `seq` seconds after `START_TIME`."""
    metadata = {
        "seq": seq,
        "txn_id": seq,
        "table_name": "public.orders",
        "op": op,
        "row_id": row_id,
    }
    return (
        metadata
        | {"commit_ts": at(seq), "received_at": at(seq), "order_row": image}
        | fields
    )


def build_begin_frame(commit_ts: datetime) -> bytes:
    return b"B" + struct.pack(
        ">qqi", 1, (commit_ts - PROTOCOL_EPOCH) // timedelta(microseconds=1), 7
    )


def build_relation_frame(
    relation_id: int, name: str, columns: Sequence[str], schema: str = "public"
) -> bytes:
    column_defs = b"".join(
        b"\x00" + column.encode() + b"\x00" + bytes(8) for column in columns
    )
    names = f"{schema}\0{name}\0d".encode()
    return (
        b"R"
        + struct.pack(">I", relation_id)
        + names
        + struct.pack(">H", len(columns))
        + column_defs
    )


def encode_tuple(values: Sequence[str | None]) -> bytes:
    def encode_value(value: str | None) -> bytes:
        return (
            b"n"
            if value is None
            else b"t" + struct.pack(">I", len(v := value.encode())) + v
        )

    return struct.pack(">H", len(values)) + b"".join(map(encode_value, values))


def build_row_frame(
    message_type: str,
    relation_id: int,
    new: Sequence | None,
    old: Sequence | None = None,
) -> bytes:
    before = (
        b"" if old is None else (b"K" if len(old) == 1 else b"O") + encode_tuple(old)
    )
    after = b"" if new is None else b"N" + encode_tuple(new)
    return message_type.encode() + struct.pack(">I", relation_id) + before + after
