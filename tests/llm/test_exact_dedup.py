import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from changewake.llm import exact_dedup, queries
from changewake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import frame, find_python_operators, with_conflicting_columns

LONG_TEXT = "long " * 400_000
ROWS = [
    *[(doc_id, "hot") for doc_id in range(100, 400)],
    *[
        (1, None),
        (2, ""),
        (3, "Case"),
        (4, "case"),
        (5, "case "),
        (6, "é"),
        (7, "e\u0301"),
    ],
    *[(8, LONG_TEXT + "a"), (9, LONG_TEXT + "b"), (10, LONG_TEXT + "a")],
    *[(11, "twice"), (11, "twice"), (None, "twice"), (None, "no id"), (None, "no id")],
]


def test_duplicate_groups_match_python_reference(strained):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: -(doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (member_id, ids[0], len(ids), not rank, digest)
            for rank, member_id in enumerate(ids)
        )

    docs = with_conflicting_columns(frame(strained, ROWS))
    groups_df = exact_duplicates(docs)
    deduped_df = drop_exact_duplicates(docs)
    assert Counter(map(tuple, groups_df.collect())) == expected
    assert deduped_df.columns == docs.columns and not find_python_operators(
        groups_df
    ) + find_python_operators(deduped_df)
    assert Counter((row.doc_id, row.salt) for row in deduped_df.collect()) == Counter(
        (ids[0], "own") for ids in groups.values()
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: F.length(content).cast("string")
    )
    docs = frame(spark, [(1, "abc"), (2, "xyz"), (3, "abc")])
    assert dict(exact_duplicates(docs).select("doc_id", "keep_id").collect()) == {
        1: 3,
        2: 2,
        3: 3,
    }
    assert sorted(row.doc_id for row in drop_exact_duplicates(docs).collect()) == [2, 3]


def test_deduplicates_on_normalised_content(spark):
    docs = frame(spark, [(1, "Case"), (2, "case")])
    assert [
        row.doc_id for row in drop_exact_duplicates(docs, F.lower("text")).collect()
    ] == [2]


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_empty_table(spark, operator):
    assert operator(frame(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(queries.exact_duplicate_groups(spark, small_dir).collect()) == sorted(
        expected
    )
