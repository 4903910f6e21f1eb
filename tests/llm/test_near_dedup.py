import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changewake.llm import queries
from changewake.llm.arrays import RaggedArray, build_shingle_sets, hash_words
from changewake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from changewake.llm.sketching import compute_band_keys, compute_similarity_sketches
from tests.llm.corpora import frame, split_words, with_conflicting_columns, words


def shingles(text: str | None) -> set:
    tokens = [word.encode().lower() for word in split_words(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_dedup(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (d, len(shingle_sets[d]), min(clusters[d]), d == min(clusters[d]))
        for d in texts
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\n\x0b\x00\xa0", max_size=60),
        min_size=2,
        max_size=5,
    )
)
def test_hashed_shingles_preserve_set_sizes_and_overlap(texts):
    hashed = list(
        build_shingle_sets(
            hash_words(pa.array(["skipped", *texts], pa.string())[1:]), 5
        )
    )
    assert [len(row) for row in hashed] == [len(shingles(text)) for text in texts]
    assert len(np.intersect1d(*hashed[:2])) == len(
        shingles(texts[0]) & shingles(texts[1])
    )


@pytest.mark.parametrize("union", [8, 80, 2000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(union):
    elements = np.random.default_rng(union).integers(-(2**63), 2**63, (300, union))
    num_exclusive = union // 8
    left, right = (
        compute_similarity_sketches(
            RaggedArray.from_sizes(side.ravel(), np.full(300, union - num_exclusive)),
            128,
        )
        for side in (elements[:, num_exclusive:], elements[:, :-num_exclusive])
    )
    jaccard_estimates = (left == right).mean(axis=1)
    assert left.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert jaccard_estimates.std() <= 1.1 * (0.75 * 0.25 / 128) ** 0.5
    assert (
        (compute_band_keys(left, 32) == compute_band_keys(right, 32)).any(axis=1).all()
    )


def make_edge_case_texts() -> dict[int, str | None]:
    """Generate edge cases for near-duplicate detection.

    Includes large groups with similarities above and below the threshold, a transitive chain
    of near duplicates, and null, blank, very short and very long texts.
    """
    rng = random.Random(1)
    base = words(110, 1)
    passage = words(60, 2)
    texts = [" ".join(base)] * 40
    for variant in range(70):
        edited = list(base)
        for pos in rng.sample(range(len(base)), rng.randint(1, 5)):
            edited[pos] = f"edit{variant % 4}"
        texts.append(" ".join(edited))
    texts += [" ".join(passage + words(rng.randint(1, 40), 100 + i)) for i in range(60)]
    chain, long_doc = words(400, 3), words(60_000, 4)
    texts += [" ".join(chain[pos : pos + 100]) for pos in range(0, 300, 12)]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:-9000]),
        " ".join(long_doc[:30_000] + words(30_000, 5)),
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"]
    texts += [None, None, "", " \t", "Two words", "two\nWORDS", "words two", "É", "é"]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-20))


def test_clusters_match_brute_force_with_small_tiles(strained):
    texts = make_edge_case_texts()
    docs = with_conflicting_columns(frame(strained, list(texts.items())))
    clusters_df = find_near_duplicates(docs, SimilarityConfig(tile_documents=8))
    assert sorted(clusters_df.collect()) == brute_force_near_dedup(texts)


def test_query_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = brute_force_near_dedup(dict(zip(table["doc_id"], table["text"])))
    assert (
        sorted(queries.near_duplicate_classes(spark, small_dir).collect()) == expected
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(words(80, 1))
    rows = [
        (5, text),
        (5, text),
        (9, text + " end"),
        (7, "a"),
        (7, "b"),
        (None, text),
        (8, None),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(None, text), (5, text), (7, "b"), (8, None)]
    assert deduped_df.orderBy("doc_id").select("doc_id", "text").collect() == expected


def test_empty_table(spark):
    assert find_near_duplicates(frame(spark, [])).collect() == []
