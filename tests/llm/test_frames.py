from itertools import accumulate

from changewake.llm.frames import with_running_sums, storage_order_key
from tests.llm.corpora import frame


def test_running_sums_accumulate_across_chunks(strained):
    rows = [(f"s{i * 37 % 200}", i) for i in range(200)]
    sizes_df = frame(strained, rows, "name string, size bigint")
    actual = (
        with_running_sums(sizes_df, ["name"], rank="1", ahead="size")
        .orderBy("name")
        .collect()
    )
    prefix_sums = accumulate((size for _, size in sorted(rows)), initial=0)
    assert actual == [
        (*row, rank, next(prefix_sums)) for rank, row in enumerate(sorted(rows))
    ]


def test_storage_order_key_preserves_row_order_of_joined_tables(spark, tmp_path):
    spark.range(9).write.parquet(f"{tmp_path}/ids")
    ids_df = spark.read.parquet(f"{tmp_path}/ids")
    joined_df = ids_df.join(ids_df, "id").orderBy("id", ascending=False)
    keyed_rows = joined_df.select(storage_order_key(joined_df), "id").collect()
    assert [row.id for row in sorted(keyed_rows)] == list(reversed(range(9)))
