"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves the columns of `docs`,
regardless of their names. Text is never truncated, null text is treated as empty, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from changewake.llm import queries
from changewake.llm.exact_dedup import drop_exact_duplicates
from changewake.llm.mixing import mix_documents
from changewake.llm.near_dedup import drop_near_duplicates
from changewake.llm.quality import drop_low_quality
from changewake.session import get_session
from changewake.storage.scratch import scratch_scope, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on `labels`. Keep all if there are no labels."""
    model = queries.train_quality_model(spark, docs, sf_dir)
    return drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null ids rank lowest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Rows with a null id or no words are retained.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, with one row for each time a document is sampled.

    Rows with a null id or no words are excluded.
    """
    return mix_documents(docs, queries.CURRICULUM)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences whose ids follow the training order.

    A document sampled twice by the mixing stage is packed twice.
    """
    return queries.build_ordered_packing_layout(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result to the cluster's shared scratch space."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the layout of the sequences")
    args = parser.parse_args()
    run(get_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
