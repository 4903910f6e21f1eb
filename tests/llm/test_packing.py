import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from changewake.llm import queries
from changewake.llm.genetic import Island
from changewake.llm.packing import EvolutionConfig, assemble_sequences, pack_sequences
from changewake.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from tests.llm.corpora import frame, make_prose, with_conflicting_columns

PIECES_SCHEMA = "doc_id bigint, length bigint, offset string"


def expected_pieces(rows, tokenizer_file: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def check_contiguous_fills(packed_rows: list) -> dict[int, int]:
    seq_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    return seq_lengths


@pytest.mark.parametrize(
    ("vocabulary", "by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_chunks_match_reference_tokenizer(spark, vocabulary, by_word):
    texts = [None, "", " \n", "a " * 63, "a " * 64, make_prose(30_000, 1), "x" * 3000]
    texts += [
        "It's  ΟΔΟΣ e \u0301 e\u0301\x0b12\xa03\x1c4 <|endoftext|>x 😀\x00 İ ' s\x85."
    ]
    rng = random.Random(0)
    texts += [
        "".join(rng.choices("aAsStÉßÿµ×Σ'.,<|  1\u0301", k=40)) for _ in range(500)
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(frame(spark, rows))
    chunks_df = tokenize_and_chunk(
        docs, resolve_tokenizer_path(vocabulary), 1, 64, by_word
    )
    assert chunks_df.collect() == expected_pieces(rows, vocabulary, 64)


def test_per_word_encoding_rejects_incompatible_tokenizer(spark):
    with pytest.raises(ValueError, match="one by one"):
        tokenize_and_chunk(
            frame(spark, []),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            1,
            64,
            by_word=True,
        )


def test_genetic_algorithm_outperforms_best_fit_decreasing():
    lengths = np.repeat([51, 27, 26, 23], [12, 12, 12, 24])
    island = Island(lengths, 100, np.random.default_rng(0))
    (greedy,) = island.found(1)
    best = island.evolve([greedy], 6, 400)[0]
    assert len(island.fills(greedy)) == 22 and len(island.fills(best)) <= 20
    assert island.fills(best).max() <= 100 and island.fills(best).sum() == lengths.sum()


def test_sharded_packing_assigns_each_row_once_and_repacks_remainders(spark):
    lengths = np.random.default_rng(1).integers(1, 40, 900).tolist()
    rows = [*enumerate(lengths), *[(7, 9)] * 450, (None, 100), (None, 100)]
    chunks_df = with_conflicting_columns(frame(spark, rows, PIECES_SCHEMA))
    packed_rows = pack_sequences(
        chunks_df, 100, EvolutionConfig(shard_pieces=150, generations=5)
    ).collect()
    seq_lengths = check_contiguous_fills(packed_rows)
    assert Counter((row.doc_id, row.length) for row in packed_rows) == Counter(rows)
    assert {row.slot for row in packed_rows} == {"own"} and max(
        seq_lengths.values()
    ) <= 100
    assert len(seq_lengths) <= math.ceil(sum(seq_lengths.values()) / 100) + 3


def test_ordered_packing_approximately_preserves_sort_order(spark):
    rng = np.random.default_rng(2)
    rows = list(zip(rng.permutation(1500).tolist(), rng.integers(1, 40, 1500).tolist()))
    config = EvolutionConfig(shard_pieces=150, generations=5)
    packed_df = pack_sequences(
        frame(spark, rows, PIECES_SCHEMA), 100, config, ["doc_id"]
    )
    sorted_rows = packed_df.orderBy("sequence_id", "offset").collect()
    seq_lengths = check_contiguous_fills(sorted_rows)
    assert Counter((row.doc_id, row.length) for row in sorted_rows) == Counter(rows)
    assert (
        max(seq_lengths.values()) <= 100
        and len(seq_lengths) <= math.ceil(sum(seq_lengths.values()) / 100) + 3
    )
    displaced_rows = [
        row for pos, row in enumerate(sorted_rows) if abs(pos - row.doc_id) > 150
    ]
    assert len(displaced_rows) <= len(rows) / 20


def test_assemble_sequences_concatenates_token_ids_by_offset(spark):
    rows = [(1, 7, 1, b"bbbb"), (2, 7, 0, b"aaaa"), (3, 8, 0, b"cccc")]
    packed_df = frame(
        spark, rows, "doc_id bigint, sequence_id bigint, offset bigint, ids binary"
    )
    expected = [(7, b"aaaabbbb", [0, 1]), (8, b"cccc", [0])]
    assert sorted(assemble_sequences(packed_df).collect()) == expected


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            frame(spark, [(1, None), (2, 0), (3, 101), (4, 100)], PIECES_SCHEMA), 100
        )


def test_empty_table(spark):
    assert queries.build_packing_layout(frame(spark, [])).collect() == []


def test_query_packs_expected_chunks_near_optimally(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    chunks = expected_pieces(
        zip(table["doc_id"], table["text"]), queries.TOKENIZER, 4096
    )
    packed_rows = queries.packed_sequences(spark, small_dir).collect()
    seq_lengths = check_contiguous_fills(packed_rows)
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    assert (
        max(seq_lengths.values()) <= 4096
        and len(seq_lengths) <= math.ceil(sum(seq_lengths.values()) / 4096) + 1
    )
