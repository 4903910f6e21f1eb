"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from changewake.llm.arrays import split_batches
from changewake.llm.frames import use_small_arrow_batches

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Sub-batches (about 1 MB each) to encode together. Larger groups deduplicate more words.
_PARTS_PER_BATCH = 16
_WORDS_PER_BATCH = 20_000
# Latin-1 letters, excluding those used as symbols.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = "Two  words,\nit's Über-été... 12 times!"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int,
    by_word: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize `docs` into one row per chunk: `doc_id`, `piece`, `start`, `length` and `ids`.

    `ids` holds little-endian 32-bit token ids. Each text is encoded in full and followed by
    `eos_id`, so a null or empty text yields only that id. Only documents longer than `max_length`
    are split, into chunks of that length plus a remainder. Every row is treated as a document,
    including duplicates and rows with a null id. Columns listed in `keep` are copied to each
    chunk; other columns are ignored.

    Set `by_word` for tokenizers that drop whitespace and encode each run of letters independently.
    Each distinct word is then encoded once, which produces the same ids several times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    if by_word and not _Encoder(tokenizer_json).works_by_word():
        raise ValueError(f"{tokenizer_path} does not encode words one by one")
    use_small_arrow_batches(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_suffix = np.array([eos_id], _TOKEN_ID_DTYPE).tobytes()
    chunk_bytes = max_length * _TOKEN_ID_DTYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        pending_batches = split_batches(batches)
        while sub_batches := list(islice(pending_batches, _PARTS_PER_BATCH)):
            encoder = encoder or _Encoder(tokenizer_broadcast.value)
            texts = [batch["text"].fill_null("") for batch in sub_batches]
            encoded = encoder.by_word(texts) if by_word else map(encoder.whole, texts)
            for batch, ids in zip(sub_batches, encoded, strict=True):
                yield _split_into_chunks(
                    batch.drop_columns("text"), ids, eos_suffix, chunk_bytes
                )
            pa.default_memory_pool().release_unused()

    input_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text", *keep)
    schema = StructType(
        [*input_df.drop("text").schema, *StructType.fromDDL("piece int, ids binary")]
    )
    return input_df.mapInArrow(tokenize_partition, schema).selectExpr(
        "doc_id",
        "piece",
        f"bigint(piece) * {max_length} AS start",
        f"length(ids) div {_TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
        *keep,
    )


def _split_into_chunks(
    docs: pa.RecordBatch, ids: pa.Array, eos_suffix: bytes, chunk_bytes: int
) -> pa.RecordBatch:
    row_indices, chunk_indices, chunks = [], [], []
    for row_idx, document in enumerate(
        token_ids + eos_suffix for token_ids in ids.to_pylist()
    ):
        for chunk_idx, chunk in enumerate(_iter_batches(document, chunk_bytes)):
            row_indices.append(row_idx)
            chunk_indices.append(chunk_idx)
            chunks.append(chunk)
    chunk_rows = docs.take(row_indices).append_column(
        "piece", pa.array(chunk_indices, pa.int32())
    )
    return chunk_rows.append_column("ids", pa.array(chunks, pa.binary()))


class _Encoder:
    """Per-task tokenizer wrapper that returns each text's token ids as bytes."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def works_by_word(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return next(self.by_word([probe])) == self.whole(probe)

    def whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = [
            np.array(encode(text).ids, _TOKEN_ID_DTYPE).tobytes()
            for text in _to_strings(texts)
        ]
        return pa.array(ids, pa.binary())

    def by_word(self, text_batches: list[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token ids for each batch, encoding each distinct word once across batches."""
        batch_offsets, dict_encoded = _dictionary_encode_words(text_batches)
        ids = self._words(dict_encoded.chunk(0).dictionary)
        for offsets, codes in zip(batch_offsets, dict_encoded.chunks, strict=True):
            ids_per_text = pa.ListArray.from_arrays(offsets, ids.take(codes.indices))
            yield pc.binary_join(ids_per_text, b"")

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode each word into token ids.

        Letters followed only by punctuation skip pre-tokenization, the most expensive step.
        """
        stems, suffixes = _split_trailing_punctuation(words)
        stems = _convert_in_batches(self._spell, stems)
        stem_ids = _encode_distinct(self._stems, stems)
        suffix_ids = _encode_distinct(self.whole, suffixes)
        return pc.binary_join_element_wise(stem_ids, suffix_ids, b"")

    def _spellings(self) -> dict[int, str]:
        """Build a translation table from each letter to its normalised, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess_letter(letter: str) -> str:
            letter = normalizer.normalize_str(letter) if normalizer else letter
            return (
                pre_tokenizer.pre_tokenize_str(letter)[0][0]
                if pre_tokenizer
                else letter
            )

        return {ord(letter): preprocess_letter(letter) for letter in _LETTERS}

    def _spell(self, stems: pa.Array) -> pa.Array:
        return pa.array(
            "\n".join(_to_strings(stems)).translate(self._spellings()).split("\n")
        )

    def _stems(self, stems: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        token_offsets = [0]
        for stem in _to_strings(stems):
            ids += [token.id for token in tokenize(stem)]
            token_offsets.append(len(ids))
        return _to_binary(ids, token_offsets)


def _dictionary_encode_words(
    text_batches: list[pa.Array],
) -> tuple[list[pa.Array], pa.ChunkedArray]:
    """Return each batch's per-text word offsets and its words encoded with a shared dictionary.

    Only one batch's words are materialized as strings at a time.
    """
    batch_offsets, dict_encoded = [], []
    for words in map(pc.ascii_split_whitespace, text_batches):
        batch_offsets.append(words.offsets)
        dict_encoded.append(words.flatten().dictionary_encode())
    return batch_offsets, pa.chunked_array(dict_encoded).unify_dictionaries()


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into a stem of letters and a suffix of trailing punctuation.

    A word that does not match this pattern gets an empty stem and is returned as the suffix.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_splittable = pc.equal(pc.binary_join_element_wise(stems, suffixes, ""), words)
    return pc.if_else(is_splittable, stems, ""), pc.if_else(
        is_splittable, suffixes, words
    )


def _encode_distinct(
    encode: Callable[[pa.Array], pa.Array], words: pa.Array
) -> pa.Array:
    # The hash table is the task's largest allocation. Release unused memory before and after, or
    # Arrow's pool would retain it on top of all the other allocations.
    pa.default_memory_pool().release_unused()
    dict_encoded = words.dictionary_encode()
    pa.default_memory_pool().release_unused()
    return _convert_in_batches(encode, dict_encoded.dictionary).take(
        dict_encoded.indices
    )


def _convert_in_batches(
    convert: Callable[[pa.Array], pa.Array], words: pa.Array
) -> pa.Array:
    """Apply `convert` in batches, since words use ten times the memory as Python objects."""
    return pa.concat_arrays(
        [convert(batch) for batch in _iter_batches(words, _WORDS_PER_BATCH)]
    )


def _iter_batches(items: Sequence, batch_size: int) -> Iterator[Sequence]:
    return (
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    )


def _to_strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _to_binary(ids: list[int], token_offsets: list[int]) -> pa.Array:
    byte_offsets = np.array(token_offsets, np.int32) * _TOKEN_ID_DTYPE.itemsize
    data = np.array(ids, _TOKEN_ID_DTYPE)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(token_offsets) - 1, buffers)
