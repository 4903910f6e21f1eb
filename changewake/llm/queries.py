"""Corpus operators with production settings, exposed as `(spark, data_dir)` query functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.llm.exact_dedup import exact_duplicates
from changewake.llm.frames import storage_order_key
from changewake.llm.html_text import extract_text
from changewake.llm.language import fit_language_model
from changewake.llm.mixing import Curriculum, plan_mix
from changewake.llm.near_dedup import find_near_duplicates
from changewake.llm.neighbours import find_nearest_neighbours
from changewake.llm.packing import pack_sequences
from changewake.llm.quality import QualityModel, fit_quality_model
from changewake.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from changewake.llm.warc import build_page_index, read_archives, write_archives
from changewake.sources.tables import table_path
from changewake.storage.scratch import create_scratch_folder

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# Sampling weights at the start, middle and end of training. The schedules (decreasing, increasing
# and constant) are assigned to sources round-robin. Their means are 3, 1 and 2.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (2.0, 2.0, 2.0))


def _schedule_by_rank(_: Column, rank: Column) -> Column:
    return F.get(
        F.array(*(F.lit(list(weights)) for weights in SCHEDULES)), rank % len(SCHEDULES)
    )


CURRICULUM = Curriculum(_schedule_by_rank, volume=1.5, max_epochs=2)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model on `docs` with the labels in `data_dir`, holding out one fifth."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_in_fold(0, 5)))


def _tokenize_with_checksums(docs: DataFrame, *keep: str) -> DataFrame:
    path = resolve_tokenizer_path(TOKENIZER)
    chunks = tokenize_and_chunk(
        docs, path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, by_word=True, keep=keep
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    return pack_sequences(_tokenize_with_checksums(docs), SEQUENCE_TOKENS)


def build_ordered_packing_layout(docs: DataFrame) -> DataFrame:
    """Like `build_packing_layout`, but assign sequence ids in the storage order of `docs`."""
    chunks = _tokenize_with_checksums(
        docs.withColumn("place", storage_order_key(docs)), "place"
    )
    return pack_sequences(chunks, SEQUENCE_TOKENS, order_by=["place", "piece"]).drop(
        "place"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 75% similarity of five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_quality_model(spark, docs, data_dir).probability("text")
    scored = docs.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is sampled and when, ordered by first appearance."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), CURRICULUM)
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of every twentieth vector, by inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens."""
    return build_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then read them back into a page index."""
    path = f"{create_scratch_folder(spark, 'archives')}/pages"
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), path, revisit_bytes=1000
    )
    return build_page_index(read_archives(spark, path))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""
