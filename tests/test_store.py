from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from haulhouse.operators.combine import run_in_parallel
from haulhouse.sources.scratch import IterationStore, materialize, releasing_scratch
from haulhouse.sources.store import MAX_FOLDERS, Store
from tests.support.compare import assert_same_rows


@pytest.fixture
def pairs(spark):
    return lambda *records: spark.createDataFrame(
        records, "key string, value int"
    ).coalesce(1)


def reopen_store(store: Store, **options) -> Store:
    return Store(store.spark, store.root, **options)


def test_writes_are_visible_to_other_readers_only_after_commit(store, pairs):
    store.save("a", pairs(("x", 1)))
    store.replace("a", pairs(("x", 2)))
    store.replace("b", pairs(("y", 3)))
    assert list(reopen_store(store)) == ["a"]
    assert_same_rows(reopen_store(store)["a"], [("x", 1)])

    store.commit(step="done")
    assert_same_rows(reopen_store(store)["a"], [("x", 2)])
    assert reopen_store(store).notes == {"step": "done"}


def test_table_can_be_overwritten_by_query_that_reads_it(store, pairs):
    store.save("a", pairs(("x", 1)))
    assert_same_rows(
        store.save("a", store["a"].withColumn("value", F.col("value") + 1)), [("x", 2)]
    )


def test_failed_transaction_rolls_back(store, pairs):
    store.save("a", pairs(("x", 1)))
    with pytest.raises(OSError), store.transaction():
        store.append("a", pairs(("lost", 2)))
        store.notes["step"] = "half"
        raise OSError("made-up failure")
    with store.transaction():
        store.append("a", pairs(("y", 3)))
    assert_same_rows(reopen_store(store)["a"], [("x", 1), ("y", 3)])
    assert store.notes == {}


def test_drafts_are_durable_but_hidden_from_readers(store, pairs):
    store.save("old", pairs(("x", 1)))
    store.clear()
    store.replace("new", pairs(("x", 2)))
    store.commit(draft=True)
    assert list(reopen_store(store)) == ["old"]
    assert list(reopen_store(store, drafts=True)) == ["new"]


def test_reopened_store_reads_latest_commit(store):
    for commit_number in range(1, 12):
        store.commit(number=commit_number)
        assert reopen_store(store).notes["number"] == commit_number


def test_concurrent_writer_cannot_overwrite_commit(store):
    concurrent_writer = reopen_store(store)
    store.commit(writer="first")
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(writer="second")


def test_append_matches_columns_by_name_and_rejects_type_mismatch(store, pairs):
    store.replace("a", pairs(("x", 1)))
    assert_same_rows(
        store.append("a", pairs(("y", 2)).select("value", "key")), [("y", 2)]
    )
    with pytest.raises(ValueError, match="has columns"):
        store.append("a", pairs(("z", 3)).withColumn("value", F.lit("three")))


def test_upsert_replaces_or_deletes_all_rows_per_key_and_allows_reinsert(store, pairs):
    def make_keys_df(*keys):
        return pairs(*((key, 0) for key in keys)).select("key")

    store.replace(
        "a",
        pairs(("kept", 1), ("changed", 1), ("changed", 2), ("deleted", 1), (None, 1)),
    )
    store.upsert(
        "a", pairs(("changed", 3), (None, 2)), make_keys_df("changed", "deleted", None)
    )
    assert_same_rows(store["a"], [("kept", 1), ("changed", 3), (None, 2)])

    store.append("a", pairs(("deleted", 4)))
    store.upsert("a", pairs(), make_keys_df("changed"))
    expected = [("kept", 1), ("deleted", 4), (None, 2)]
    assert_same_rows(store["a"], expected)

    store.compact("a")
    (folder,) = store.folders("a")
    assert_same_rows(store.spark.read.parquet(folder), expected)


def test_small_batches_are_compacted_without_rewriting_large_table(spark, store):
    def make_df(start, end, value):
        return spark.range(start, end, numPartitions=1).select(
            "id", F.lit(value).alias("value")
        )

    store.save("a", make_df(0, 100_000, -1))
    base_folders = store.folders("a")
    for i in range(2 * MAX_FOLDERS):
        with store.batch():
            # Each batch deletes the row written by the previous batch.
            store.upsert(
                "a", make_df(i + 1, i + 2, i), make_df(i, i + 2, 0).select("id")
            )
    assert (
        store.folders("a")[:1] == base_folders
        and len(store.folders("a")) <= MAX_FOLDERS
    )
    assert_same_rows(store.matching("a", spark.range(18)), [(16, 15), (17, -1)])


def test_superseded_versions_are_listed_but_not_deleted(store, pairs):
    store.save("a", pairs(("x", 1)))
    original_folders = store.folders("a")
    store.save("a", pairs(("x", 2)))
    assert store.superseded_folders() == original_folders
    assert Path(original_folders[0]).is_dir()


def test_partitioned_table_preserves_schema_even_when_empty(store, pairs):
    assert store.append("a", pairs(), partition_by=["key"]).columns == ["key", "value"]
    store.append("a", pairs(("007", 1)))
    assert_same_rows(store["a"], [("007", 1)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    for file in materialize(spark.range(3)).inputFiles():
        assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)


def on_disk(df) -> bool:
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_scratch_files_are_deleted_on_context_exit_including_those_from_other_threads(
    spark,
):
    outer_df = materialize(spark.range(3))
    with releasing_scratch():
        scoped_dfs = [
            materialize(spark.range(3)),
            *run_in_parallel(spark, materialize, [spark.range(3)]),
        ]
        assert all(map(on_disk, scoped_dfs))
    assert on_disk(outer_df) and not any(map(on_disk, scoped_dfs))


def test_iteration_store_retains_only_latest_state_and_result(spark):
    iteration_store = IterationStore(spark)
    first_df = iteration_store.save("state", spark.range(3))
    second_df = iteration_store.save("state", first_df.filter("id > 0"))
    assert (on_disk(first_df), on_disk(second_df)) == (False, True)
    result_df = iteration_store.finish(second_df)
    assert not on_disk(second_df)
    assert result_df.sparkSession is spark
    assert_same_rows(result_df, [(1,), (2,)])
