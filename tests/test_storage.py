from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from changewake.sources.tables import read_table
from changewake.storage.folders import Folder
from changewake.storage.observations import ObservationTable
from changewake.storage.scratch import materialize, scratch_scope, create_scratch_folder
from changewake.storage.tables import KeyedTable, Table, load, save
from tests.builders import at, frame
from tests.builders import table as input_table
from tests.compare import as_rows, assert_same_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_append_is_idempotent_per_tag(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for tag, value in [("s-1", 1), ("s-11", 2), ("1", 3), ("s-1", 4)]:
        table.append(frame(spark, KEY_VALUE_SCHEMA, [("a", value)]), tag)
    assert_same_rows(table.read(), [("a", 1), ("a", 2), ("a", 3)])
    assert_same_rows(table.read(without="s-1"), [("a", 2), ("a", 3)])
    assert_same_rows(table.read_part("1"), [("a", 3)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.create(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    failing_df = spark.range(9).selectExpr(
        "'b' AS key", "int(if(id = 8, raise_error('x'), id)) value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("a", 1)])


def test_overwrite_preserves_existing_files_and_reader_snapshots(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    original_df = save(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), str(tmp_path))
    save(original_df.withColumn("value", F.col("value") + 1), str(tmp_path))
    assert_same_rows(load(spark, str(tmp_path)), [("a", 2)])
    assert_same_rows(original_df, [("a", 1)])
    assert len(Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).superseded()) == 1
    assert (tmp_path / "notes.txt").exists()


def test_delete_does_not_affect_later_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    special_char_key = "a+b=c/ "
    table.append(
        frame(spark, KEY_VALUE_SCHEMA, [(special_char_key, 1), ("a", 2), (None, 3)])
    )
    table.delete("key", special_char_key)
    table.append(frame(spark, KEY_VALUE_SCHEMA, [(special_char_key, 4)]))
    assert_same_rows(table.read(), [("a", 2), (None, 3), (special_char_key, 4)])


def test_partition_values_round_trip(spark, tmp_path):
    rows = [(key, 1) for key in ["", "007", "a/b=c %", "x ", "空"]]
    assert_same_rows(
        save(frame(spark, KEY_VALUE_SCHEMA, rows), str(tmp_path), partition_by=["key"]),
        rows,
    )


@pytest.mark.parametrize(("version", "winner"), [([], 2), (["value"], 9)])
def test_keyed_table_keeps_one_row_per_key_across_compactions(
    spark, tmp_path, version, winner
):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], version, fold_every=2
    )
    for batch_id, value in enumerate([5, 9, 1, 2]):
        table.merge(
            frame(spark, KEY_VALUE_SCHEMA, [("hot", value), (f"k{batch_id}", 0)]),
            f"t{batch_id}",
        )
    assert table.superseded()
    assert_same_rows(
        table.read(), [("hot", winner), *((f"k{batch_id}", 0) for batch_id in range(4))]
    )
    assert table.read(without="t3").count() == 4
    lookup_keys_df = frame(spark, "key string", [("hot",), ("hot",), ("absent",)])
    assert_same_rows(table.read(matching=lookup_keys_df), [("hot", winner)])


def test_reset_removes_exactly_one_approach_or_all(spark, odd_dir, tmp_path):
    events_df = read_table(spark, odd_dir, "benchmark_events")
    table = ObservationTable(spark, str(tmp_path)).replace(events_df)
    assert_same_rows(table.read(), events_df)
    for approach in ("drasi", "drasi", "other", "never seen"):
        table.reset(approach)
    assert_same_rows(
        table.read(), events_df.filter("approach NOT IN ('drasi', 'other')")
    )
    assert_same_rows(load(spark, str(tmp_path)), table.read())
    assert table.generation("drasi") and not table.generation("debezium")
    assert [Path(folder).name for folder in table.superseded()] == ["section=drasi"]

    table.reset()
    assert table.read().count() == 0 and table.read().dtypes == events_df.dtypes


def test_compaction_bounds_part_count_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    table = Table(spark, str(tmp_path), "id bigint", fold_every=3)
    for batch_id in range(20):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}")
        assert len(table.versions.latest().parts) <= 6
    table.append(spark.range(1), "batch-2")
    assert_same_rows(load(spark, str(tmp_path)), spark.range(20))


def test_observations_get_increasing_ids_and_date_partitions(strained, tmp_path):
    def make_observations(*seconds: int):
        rows = [
            {"id": 500, "approach": "drasi", "observed_at": at(second)}
            for second in seconds
        ]
        return input_table(strained, "benchmark_events", rows)

    table = ObservationTable(strained, str(tmp_path)).replace(make_observations(0))
    table.append(make_observations(*range(30, 0, -1)))
    table.append(make_observations(200_000, 31))
    stored_rows = sorted(as_rows(table.read().select("id", "observed_at")))
    assert len(dict(stored_rows)) == 33
    assert [observed_at for _, observed_at in stored_rows] == [
        *map(at, range(32)),
        at(200_000),
    ]
    assert (
        table.read_last_day().count() == 1 and table.read_last_day(at(5)).count() == 32
    )


def test_scratch_folders_use_checkpoint_dir_and_cleanup_is_scoped(spark):
    unscoped_dir = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "test")
        materialized = materialize(spark.range(4), total=F.sum("id"))
        assert (
            materialized.size,
            materialized.metrics["total"],
            materialized.rows.count(),
        ) == (4, 6, 4)
    assert unscoped_dir.startswith(checkpoint_dir) and scoped_dir.startswith(
        checkpoint_dir
    )
    assert Path(unscoped_dir.removeprefix("file:")).exists()
    assert not Path(scoped_dir.removeprefix("file:")).exists()


def test_scratch_folder_requires_shared_storage_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/on/one/machine"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=sc, conf=conf), "test")
