"""Tests for the table store and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from sqlinlay.distributed.lookup import LookupKeys
from sqlinlay.sources import buckets, scratch
from sqlinlay.sources.store import ConcurrentCommitError, Store
from tests.support import assert_rows_equal, settings, shuffled_rows, read_tree_contents


def create_key_value_df(spark, n_rows):
    return spark.range(n_rows).selectExpr("id AS key", "md5(string(id)) AS value")


def get_input_folders(df, store):
    base_path = store.location.removeprefix("file:")
    return {Path(file).parent for file in df.inputFiles() if base_path in file}


def test_interrupted_commit_is_not_visible_and_retry_succeeds(spark, store):
    with store.commit() as txn:
        txn.write("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.commit() as txn:
        txn.write("numbers", spark.range(5))
        txn.write("others", spark.range(1))
        assert_rows_equal(store.latest().read("numbers"), [(0,), (1,)])
        raise KeyboardInterrupt
    assert store.latest().table_names() == ["numbers"]

    previous_snapshot = store.latest()
    with Store(spark, store.location).commit() as txn:
        txn.write("numbers", spark.range(7, 8))
    assert_rows_equal(store.latest().read("numbers"), [(7,)])
    assert_rows_equal(previous_snapshot.read("numbers"), [(0,), (1,)])


def test_updates_match_in_memory_reference(spark, store):
    rng, expected_by_key = random.Random(3), {}
    for step in range(12):
        keys = rng.sample(range(8), 3)
        rows = [(key, step * 10 + i) for key in keys[:2] for i in range(1 + step % 2)]
        df = spark.createDataFrame(rows, "key int, value int")
        with store.commit() as txn:
            if step % 2:
                txn.replace_groups(
                    "table", df, spark.createDataFrame(keys, "int").toDF("key")
                )
            else:
                changes = [(*row, False) for row in rows] + [(keys[2], None, True)]
                df = spark.createDataFrame(changes, "key int, value int, gone boolean")
                txn.upsert("table", df, ["key"], delete_if="gone")
        expected_by_key |= {key: [row for row in rows if row[0] == key] for key in keys}
        assert_rows_equal(
            store.latest().read("table"), sum(expected_by_key.values(), [])
        )
    assert_rows_equal(
        spark.read.parquet(*store.latest().folders("table")),
        sum(expected_by_key.values(), []),
    )
    lookup_df = spark.createDataFrame(
        [(key, key * 30) for key in range(4)], "key int, value int"
    )
    for col_index, col_name in enumerate(lookup_df.columns):
        lookup_values = {row[col_name] for row in lookup_df.collect()}
        rows = [
            row
            for row in sum(expected_by_key.values(), [])
            if row[col_index] in lookup_values
        ]
        assert_rows_equal(
            store.latest().read("table", LookupKeys(lookup_df, col_name)), rows
        )


def test_upsert_and_lookup_of_distant_keys_touch_only_their_buckets(spark, store):
    with store.commit() as initial_txn:
        initial_txn.write("table", create_key_value_df(spark, 1000), by=["key"])
    # These keys have a narrower type than the table's key, so Spark would hash them differently.
    changes_df = spark.createDataFrame(
        [(0, "first"), (999, "last")], "key int, value string"
    )
    with store.commit() as upsert_txn:
        upsert_txn.upsert("table", changes_df, ["key"])
    assert (
        len(set(upsert_txn.folders("table")) - set(initial_txn.folders("table"))) <= 2
    )
    assert len(upsert_txn.folders("table")) == buckets.MIN_BUCKETS

    result_df = upsert_txn.read("table", LookupKeys(changes_df, "key"))
    assert_rows_equal(result_df, changes_df.collect())
    assert (
        len(get_input_folders(result_df, store)) <= 2
        and upsert_txn.read("table").count() == 1000
    )
    with store.commit() as noop_txn:
        noop_txn.upsert("table", changes_df.limit(0), ["key"])
    assert noop_txn.folders("table") == upsert_txn.folders("table")


def test_bucket_count_increases_when_table_grows(spark, store, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 30_000)
    for n_rows in 100, 20_000:
        with store.commit() as txn:
            txn.upsert("table", create_key_value_df(spark, n_rows), ["key"])
        assert (len(txn.folders("table")) > buckets.MIN_BUCKETS) == (n_rows > 100)
    assert store.latest().read("table").count() == 20_000
    result_df = store.latest().read(
        "table", LookupKeys(create_key_value_df(spark, 1), "key")
    )
    assert result_df.count() == len(get_input_folders(result_df, store)) == 1


def test_large_table_is_shuffled_once_and_rebuilt_in_one_write(
    spark, store, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 30_000)
    df = scratch.materialize(create_key_value_df(spark, 20_000))
    for is_rebuild in False, True:
        if is_rebuild:
            monkeypatch.setattr(
                buckets, "materialize", lambda _: pytest.fail("written twice")
            )
        with shuffled_rows(spark) as shuffle_counts, store.commit() as txn:
            txn.write("table", df, by=["key"])
        assert (
            sum(shuffle_counts) == 20_000
            and len(txn.folders("table")) >= 2 * buckets.MIN_BUCKETS
        )
        assert_rows_equal(txn.read("table"), df.collect())


def test_bucket_count_decreases_when_table_shrinks(spark, store, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 20_000)
    df = create_key_value_df(spark, 40_000)
    with store.commit() as txn:
        txn.write("table", df, by=["key"])
        txn.upsert(
            "table", df.selectExpr("*", "key >= 200 AS gone"), ["key"], delete_if="gone"
        )
    assert len(txn.folders("table")) == buckets.MIN_BUCKETS
    assert_rows_equal(
        txn.read("table", LookupKeys(df, "key")),
        create_key_value_df(spark, 200).collect(),
    )


def test_skewed_bucket_is_written_by_multiple_tasks(spark, store):
    skewed_df = create_key_value_df(spark, 30_000).selectExpr(
        "if(key % 3 = 0, 0, key) AS key", "value"
    )
    small_partitions = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    with settings(spark, small_partitions), store.commit() as txn:
        txn.write("table", skewed_df, by=["key"])
    hot_key_df = txn.read("table").filter("key = 0")
    assert hot_key_df.select("_metadata.file_name").distinct().count() > 2


def test_upsert_matches_null_keys_and_can_delete_last_row(spark, store):
    df = spark.createDataFrame([(None, 1)], "key string, value int")
    with store.commit() as txn:
        txn.write("table", df)
        txn.upsert("table", df.selectExpr("key", "2 AS value"), ["key"])
    assert_rows_equal(txn.read("table"), [(None, 2)])
    with store.commit() as txn:
        txn.upsert(
            "table", df.selectExpr("*", "true AS gone"), ["key"], delete_if="gone"
        )
    assert txn.folders("table") == txn.read("table").collect() == []


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentCommitError), store.commit() as slow_txn:
        slow_txn.write("slow", spark.range(1))
        with Store(spark, store.location).commit() as fast_txn:
            fast_txn.write("quick", spark.range(1))
    assert store.latest().table_names() == ["quick"]


def test_rejects_key_and_schema_changes(spark, store):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError, match="updated by"), store.commit() as txn:
        txn.upsert("table", df, ["a"])
        txn.upsert("table", df, ["b"])
    with pytest.raises(ValueError, match="other columns"), store.commit() as txn:
        txn.append("table", df, by=["a"])
        txn.append("table", df.drop("b"), by=["a"])


def test_unbucketed_table_is_readable_as_plain_parquet(spark, store):
    with store.commit() as txn:
        txn.attach(numbers=spark.range(2))
    assert_rows_equal(
        spark.read.parquet(*store.latest().folders("numbers")), [(0,), (1,)]
    )


def test_store_path_can_contain_special_characters(spark, tmp_path):
    store = Store(spark, tmp_path / "a b%20[1]{x}")
    with store.commit() as txn:
        txn.export(
            "tree", spark.createDataFrame([("f", "text")], "path string, text string")
        )
    assert store.latest().read("tree_export").count() == 1
    assert read_tree_contents(store.latest().tree("tree")) == {"f": b"text"}


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped_path = (
            scratch.materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_path.startswith(checkpoint_dir) and Path(scoped_path).exists()
    assert not Path(scoped_path).exists()
    assert unscoped_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
