import hashlib
import struct
from collections import Counter

import duckdb
import pytest
import zstandard

from changewake.llm import queries
from changewake.llm.warc import build_page_index, read_archives, write_archives
from changewake.llm.warc_format import (
    Archive,
    build_dictionary_frame,
    format_record,
    format_labelled_digest,
)
from tests.llm.corpora import frame, make_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
SAMPLE_RECORD = format_record(
    {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2026-03-02T00:00:00Z",
        "WARC-Payload-Digest": format_labelled_digest(hashlib.sha1(b"hello").digest()),
    },
    b"hello",
)
compress = zstandard.ZstdCompressor(write_checksum=True).compress


def read_payloads_or_errors(content: bytes, max_record_bytes: int = 1000) -> list:
    records = Archive(memoryview(content), max_record_bytes).records()
    return [problem or payload for _, _, payload, problem in records]


# Each record is corrupted on purpose.
@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"WARC/1.1", b"WARC/9.9", "unknown_version"),
        (b"WARC-Type:", b"WARC Type", "malformed_header"),
        (b"WARC-Record-ID", b"Other", "missing_field"),
        (b"2026-03-02T", b"yesterday ", "malformed_date"),
        (b"Length: 5", b"Length: 4", "wrong_length"),
        (b"hello\r\n\r\n", b"hello", "wrong_length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + SAMPLE_RECORD, "wrong_length"),
        (b"hello", b"jello", "wrong_digest"),
        (b"hello", b"hello" * 300, "record_too_large"),
    ],
)
def test_reports_invalid_record_and_continues_reading(old, new, problem):
    assert read_payloads_or_errors(
        compress(SAMPLE_RECORD.replace(old, new)) + compress(SAMPLE_RECORD)
    ) == [problem, b"hello"]


def test_reports_corrupt_and_truncated_frames():
    valid_frame = compress(SAMPLE_RECORD)
    assert read_payloads_or_errors(
        valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]) + valid_frame
    ) == ["damaged_frame", b"hello"]
    assert read_payloads_or_errors(valid_frame + b"junk") == [b"hello", "not_a_frame"]
    assert read_payloads_or_errors(
        build_dictionary_frame(SAMPLE_RECORD)[:-1] + b"\0" + valid_frame
    ) == ["damaged_dictionary"]
    for size in range(1, len(valid_frame)):
        assert read_payloads_or_errors(valid_frame + valid_frame[:size]) == [
            b"hello",
            "truncated_archive",
        ]


def test_reads_compressed_and_uncompressed_dictionaries():
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(SAMPLE_RECORD)
    )
    dict_compressed_record = compressor.compress(SAMPLE_RECORD)
    uncompressed_dict_frame = (
        struct.pack("<II", 0x184D2A5D, len(SAMPLE_RECORD)) + SAMPLE_RECORD
    )
    assert read_payloads_or_errors(
        build_dictionary_frame(SAMPLE_RECORD) + dict_compressed_record
    ) == [b"hello"]
    assert read_payloads_or_errors(
        uncompressed_dict_frame + dict_compressed_record
    ) == [b"hello"]
    assert read_payloads_or_errors(dict_compressed_record) == ["damaged_frame"]


def test_round_trip_with_revisits_and_edge_case_rows(strained, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    html_with_delimiters = "\r\n\r\nWARC/1.1\r\n\0\r\n\r\n"
    rows = [(i, "http://a.example/", large_html) for i in range(100, 160)]
    rows += [
        (159, None, large_html),
        (None, "", large_html),
        (1, "http://b.example/\r\nWARC-Type: é", html_with_delimiters),
    ]
    rows += [
        (2, None, None),
        (3, None, ""),
        (4, None, small_html),
        (5, None, small_html),
    ]
    rows += [(6, None, make_prose(900_000, 1)), rows[0]]
    write_archives(
        with_conflicting_columns(frame(strained, rows, PAGES_SCHEMA)), f"{tmp_path}/out"
    )
    records_df = read_archives(strained, f"{tmp_path}/out")

    expected_index = Counter()
    expected_payloads = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 159
        type_and_reference = ("revisit", 159) if is_revisit else ("response", None)
        expected_index[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        ] += 1
        expected_payloads[b"" if is_revisit else payload] += 1
    assert Counter(map(tuple, build_page_index(records_df).collect())) == expected_index
    assert Counter(row.payload for row in records_df.collect()) == expected_payloads


def test_output_files_are_valid_zstandard_streams(spark, small_dir, tmp_path):
    pages_df = spark.read.parquet(f"{small_dir}/pages.parquet")
    write_archives(pages_df, f"{tmp_path}/out")
    (content,) = [file.read_bytes() for file in tmp_path.glob("out/*.warc.zst")]
    magic, dictionary_size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dictionary_size])
    )
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        content, read_across_frames=True
    )
    assert (
        magic == 0x184D2A5D and stream.read().count(b"WARC/1.1\r\n") == pages_df.count()
    )


def test_splits_large_partition_into_bounded_self_contained_files(spark, tmp_path):
    rows = [(i, None, make_prose(300, i)) for i in range(600)]
    pages_df = frame(spark, rows, PAGES_SCHEMA).coalesce(1)
    write_archives(pages_df, f"{tmp_path}/out", file_bytes=10_000)
    archives = [file.read_bytes() for file in tmp_path.glob("out/*.warc.zst")]
    assert len(archives) > 32 and not list(tmp_path.glob("out/*.txt"))
    for content in archives:
        magic, dictionary_size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D and len(content) - dictionary_size < 12_000
    payloads = [
        payload
        for content in archives
        for payload in read_payloads_or_errors(content, 100_000)
    ]
    assert sorted(payloads) == sorted(html.encode() for _, _, html in rows)


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        compress(SAMPLE_RECORD) + compress(SAMPLE_RECORD)[:-9]
    )
    records = read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.problem for row in records] == [None, "truncated_archive"]
    with pytest.raises(Exception, match="truncated_archive at byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    write_archives(frame(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert build_page_index(read_archives(spark, f"{tmp_path}/out")).collect() == []


def test_archived_pages_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/pages.parquet").create_view("pages")
    expected = connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert sorted(queries.archived_pages(spark, small_dir).collect()) == sorted(
        expected
    )
