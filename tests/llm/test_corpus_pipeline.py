from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import frame, make_prose, with_conflicting_columns


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [(i, make_prose(60 + i, i), "en", f"s{i % 3}") for i in range(60)]
    # These texts are corrupted on purpose.
    corrupted = [
        (100 + i, text.replace(" ", "### "), "en", source)
        for i, text, _, source in clean[:30]
    ]
    duplicates = [
        (200, *clean[0][1:]),
        (201, clean[1][1] + " More.", None, None),
        clean[2],
    ]
    edge_cases = [
        (202, make_prose(9000, 202), None, None),
        (None, make_prose(70, 203), "en", "s0"),
    ]
    labels = [(row[0], int(row in clean)) for row in clean + corrupted[:20]]
    frame(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = input_docs = with_conflicting_columns(
        frame(spark, clean + corrupted + duplicates + edge_cases)
    )
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts[name] = Counter(
            row.doc_id for row in docs.collect() if not row.asDict().get("piece")
        )

    assert id_counts["quality_filter"] == Counter(
        row[0] for row in clean + duplicates + edge_cases
    )
    assert id_counts["exact_dedup"] == id_counts["quality_filter"] - Counter([0, 2])
    assert id_counts["near_dedup"] == id_counts["exact_dedup"] - Counter([201])
    assert id_counts["source_mix"].keys() <= id_counts["near_dedup"].keys() - {None}
    assert (
        max(id_counts["source_mix"].values()) == 2
        and id_counts["packing"] == id_counts["source_mix"]
    )


def test_corpus_without_words_or_labels_produces_no_sequences(spark, tmp_path):
    frame(spark, [(1, None), (2, "")]).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packing_preserves_storage_order_of_source_mix(spark, tmp_path):
    # Each document fills most of a sequence, and later files are larger, so they are read first.
    rows = [(-i, "a " * 3000, make_prose(200 * i, i)) for i in range(8)]
    docs = frame(spark, rows).repartitionByRange(4, F.desc("doc_id"))
    docs.sortWithinPartitions(F.desc("doc_id")).write.parquet(f"{tmp_path}/mix")
    packed_df = corpus_pipeline.pack(
        spark, spark.read.parquet(f"{tmp_path}/mix"), str(tmp_path)
    )
    sorted_rows = packed_df.orderBy("sequence_id").collect()
    assert [row.doc_id for row in sorted_rows] == [row[0] for row in rows]
