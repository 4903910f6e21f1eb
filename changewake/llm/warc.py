"""Write pages to Zstandard-compressed WARC archives and read archives back as records.

An archive starts with a skippable frame containing its compression dictionary, followed by one
frame per record. I/O goes through Spark's own reader and output committer, so any storage that
Spark supports works, and a task that runs twice does not leave duplicate files.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from changewake.concurrency import run_concurrently
from changewake.llm import warc_format
from changewake.llm.arrays import text_slices
from changewake.llm.frames import salted_join, use_small_arrow_batches
from changewake.operators.skew import lookup_join
from changewake.storage.folders import Folder
from changewake.storage.scratch import materialize

_SUFFIX = ".warc.zst"
_BATCH_BYTES = 4 << 20
_ESTIMATED_HEADER_BYTES = 512
_DICTIONARY_BYTES = 32 << 10
_SAMPLE_BYTES = 1 << 20
_MAX_CONCURRENT_RENAMES = 32
# WARC profile URI for revisit records whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 64 << 20,
) -> None:
    """Write one WARC record per row (`page_id`, `url`, `html`) to the new directory `path`.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the largest id is
    written as a response and the others as revisits that refer to it. Null ids rank lowest, and
    duplicate rows each get a record of the same type. Payloads are never truncated. A null `html`
    is written as an empty payload and a null `url` as `about:blank`. Other columns are ignored, and
    empty input produces archives with no records.

    Each task rolls over to a new archive after about `file_bytes`, regardless of partition size,
    because readers load an entire file into memory.
    """
    use_small_arrow_batches(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
    )
    originals = materialize(
        hashed_pages.where(F.length("payload") >= revisit_bytes)
        .groupBy("sha256")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = lookup_join(
        hashed_pages,
        originals.rows,
        ["sha256"],
        "xxhash64(page_id)",
        "left",
        table_size=originals.size,
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunk_bytes = min(file_bytes, _BATCH_BYTES)
    chunks_per_file = file_bytes // chunk_bytes

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[rows] for batch in batches for rows in text_slices(batch["payload"])
        )
        records = (
            _format_page_record(page, warc_date)
            for batch in sub_batches
            for page in batch.to_pylist()
        )
        dictionary_frame, frames = _compress(records)
        for chunk_idx, chunk in enumerate(_batch_by_bytes(frames, chunk_bytes)):
            if chunk_idx % chunks_per_file == 0:
                chunk.insert(0, dictionary_frame)
            # Spark's text writer appends a newline to each row; wrap it in a skippable frame.
            yield pa.record_batch(
                {
                    "bytes": [
                        b"".join(chunk) + warc_format.build_skippable_frame_header(1)
                    ]
                }
            )

    chunks = joined.mapInArrow(encode_partition, "bytes binary").selectExpr(
        "string(bytes)"
    )
    writer = chunks.write.option("maxRecordsPerFile", chunks_per_file)
    writer.text(path, compression="none", lineSep="\n")
    _rename_archive_files(Folder(pages.sparkSession, path))


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read all WARC records under `path` as `file`, `offset`, `fields`, `payload` and `problem`.

    `fields` maps lowercase header names to values. A corrupt frame, malformed header, or length or
    digest mismatch fails the job if `strict` is set, and is otherwise reported in `problem`. Each
    task holds one compressed file (limited to 2 GB by Spark) and a few megabytes of records.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                archive = warc_format.Archive(
                    memoryview(content.as_buffer()), max_record_bytes
                )
                for offset, fields, payload, problem in archive.records():
                    if problem and strict:
                        raise ValueError(f"{problem} at byte {offset} of {file_path}")
                    yield file_path, offset, fields, payload, problem

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_bytes(
            iter_records(batches), _BATCH_BYTES, _estimate_record_bytes
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_RECORD_SCHEMA)

    use_small_arrow_batches(spark)
    reader = spark.read.format("binaryFile")
    files = reader.options(pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True).load(
        path
    )
    return files.select("path", "content").mapInArrow(
        decode_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per page record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`.
    Size and SHA-1 are computed from the payload as read; revisits use the referenced response's.
    """
    index = materialize(
        records.selectExpr(
            "try_cast(fields['page-id'] AS bigint) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
            "fields['warc-type'] AS record_type",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response_id",
        ),
        revisits=F.expr("count_if(record_type = 'revisit')"),
    )
    responses = index.rows.where("record_type = 'response'")
    revisits = index.rows.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    targets = responses.withColumnRenamed("page_id", "refers_to").drop("record_type")
    resolved_revisits = salted_join(
        revisits,
        targets.dropDuplicates(["response_id"]),
        ["response_id"],
        "page_id",
        "left",
        index.metrics["revisits"],
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def _format_page_record(page: dict, warc_date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"page:{page_id}:{page['sha256'].hex()}:{warc_date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": warc_format.format_labelled_digest(page["sha1"]),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    return warc_format.format_record(
        fields, http_header if is_revisit else http_header + page["payload"]
    )


def _compress(records: Iterator[bytes]) -> tuple[bytes, Iterator[bytes]]:
    """Return the dictionary frame and an iterator of compressed frames, one per record.

    The dictionary frame is empty if there are too few records to train a dictionary.
    """
    sample = next(_batch_by_bytes(records, _SAMPLE_BYTES), [])
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=256, d=8)
        dictionary_frame = warc_format.build_dictionary_frame(dictionary.as_bytes())
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return dictionary_frame, map(compressor.compress, chain(sample, records))


def _rename_archive_files(folder: Folder) -> None:
    """Replace the `.txt` suffix hard-coded by Spark's text writer with the archive suffix.

    Renames run concurrently because each one blocks on the storage system.
    """

    def rename_files(names: list[str]) -> None:
        for name in names:
            folder.rename(name, name.removesuffix(".txt") + _SUFFIX)

    part_files = folder.names("part-")
    num_workers = min(len(part_files), _MAX_CONCURRENT_RENAMES)
    run_concurrently(
        folder.spark,
        *(
            partial(rename_files, part_files[i::num_workers])
            for i in range(num_workers)
        ),
    )


def _estimate_record_bytes(record: tuple) -> int:
    _, _, _, payload, _ = record
    return _ESTIMATED_HEADER_BYTES + len(payload or b"")


def _batch_by_bytes(items: Iterator, min_bytes: int, size_func=len) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_func(item)
        if batch_bytes >= min_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
