"""Decode the Kafka feed: one JSON envelope per row change, with or without a schema wrapper."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.functions.numbers import amount_from_base64
from changewake.functions.times import from_epoch_millis, parse_time_text
from changewake.model import ORDERS_TOPIC
from changewake.sources.messages import (
    prevent_inlining,
    parse_json_fields,
    rejection_reason_sql,
    with_json_object,
)

# Fields read from the envelope and its nested objects. Columns added upstream are ignored.
_ENVELOPE_SCHEMA = (
    "op string, ts_ms variant, source string, before string, after string"
)
_ENVELOPE_PART_SCHEMAS = {
    "source": "ts_ms string, lsn string",
    "before": "id string",
    "after": (
        "id variant, customer_id string, amount string, currency string, status string, "
        "created_at string, updated_at string"
    ),
}


def parse_envelopes(records: DataFrame, *parts: str) -> DataFrame:
    """Add `envelope`, `commit_ts` and `connector_ts`, and set `problem` if there is no envelope.

    Nested objects in `envelope` remain JSON strings. `source` and any other requested `parts` are
    also parsed into top-level struct columns.
    """
    # Null and missing fields parse the same, so re-parse the few records that may have a null payload.
    has_payload_key = r"""(contains(record_value, 'payload') OR contains(record_value, r'\u006')
        OR contains(record_value, r'\u007'))
        AND array_contains(json_object_keys(record_value), 'payload')"""
    top_level_fields = ", ".join(
        f"message.{field.split()[0]}" for field in _ENVELOPE_SCHEMA.split(",")
    )
    envelope = F.expr(
        f"""CASE WHEN message.payload IS NOT NULL THEN message.payload
        WHEN message IS NULL OR {has_payload_key} THEN NULL ELSE struct({top_level_fields}) END"""
    )
    parsed = with_json_object(
        records,
        "record_value",
        f"payload struct<{_ENVELOPE_SCHEMA}>, {_ENVELOPE_SCHEMA}",
    )
    parsed = parsed.withColumn("envelope", prevent_inlining(envelope))
    for part in ("source", *parts):
        part_struct = parse_json_fields(
            f"envelope.{part}", _ENVELOPE_PART_SCHEMAS[part]
        )
        parsed = parsed.withColumn(part, prevent_inlining(part_struct))
    return parsed.withColumns(
        {
            "commit_ts": from_epoch_millis(F.col("source.ts_ms")),
            "connector_ts": from_epoch_millis(
                F.expr("try_cast(envelope.ts_ms AS string)")
            ),
            "problem": F.expr(f"""CASE WHEN envelope IS NOT NULL THEN NULL
                WHEN record_value IS NULL THEN 'tombstone'
                WHEN {has_payload_key} THEN 'no_envelope'
                ELSE {rejection_reason_sql("record_value", "not_json_object")} END"""),
        }
    ).drop("message")


def decode_order_changes(records: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Decode records into typed order changes. Invalid rows get a `problem` and the raw `message`.

    Tombstones are dropped because they only mark a deleted key for log compaction.
    """
    order_records = records.filter(
        (F.col("topic") == topic) & F.col("record_value").isNotNull()
    )
    return (
        parse_envelopes(order_records, "before", "after")
        .withColumn("image", F.expr("if(envelope.op = 'd', NULL, after)"))
        .withColumns(
            {
                "lsn": F.expr("try_cast(source.lsn AS bigint)"),
                "op": F.expr("""CASE WHEN envelope.op IN ('c', 'r') THEN 'insert'
                    WHEN envelope.op = 'u' THEN 'update'
                    WHEN envelope.op = 'd' THEN 'delete' END"""),
                "id": F.expr("""try_cast(
                    if(envelope.op = 'd', before.id, string(image.id)) AS bigint)"""),
                "customer_id": F.col("image.customer_id"),
                "amount": amount_from_base64(F.col("image.amount")),
                "currency": F.col("image.currency"),
                "status": F.col("image.status"),
                "created_at": parse_time_text(F.col("image.created_at")),
                "updated_at": parse_time_text(F.col("image.updated_at")),
            }
        )
        .withColumn(
            "problem",
            F.expr(
                """CASE WHEN problem IS NOT NULL THEN problem
                WHEN op IS NULL THEN 'unknown_operation'
                WHEN id IS NULL THEN 'no_id' WHEN lsn IS NULL THEN 'no_position' END"""
            ),
        )
        .withColumn("message", F.expr("if(problem IS NULL, NULL, record_value)"))
        .drop("envelope", "image", "record_key", "record_value")
    )


def from_kafka(records: DataFrame, run_label: str | None = None) -> DataFrame:
    """Convert Kafka source rows to topic records, using the micro-batch time as `received_at`."""
    return records.select(
        F.col("offset").alias("record_offset"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("broker_ts"),
        F.current_timestamp().alias("received_at"),
        F.lit(run_label).cast("string").alias("run_label"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = ORDERS_TOPIC,
    max_offsets_per_trigger: int | None = None,
    run_label: str | None = None,
) -> DataFrame:
    """Stream a Kafka topic from its earliest offsets. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return from_kafka(
        spark.readStream.format("kafka").options(**options).load(), run_label
    )
