"""Tests for the result store and the shared checkpoint directory."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from barflow.session import CHECKPOINT_DIR_KEY, ensure_shared_dir
from barflow.sources import store as store_module
from barflow.sources.store import Append, Store, Upsert, publish
from tests.rows import create_df, collect_sorted_tuples


def create_key_value_df(spark, **values):
    return create_df(spark, values.items(), "key string, value long")


def build_upsert(df, deleted):
    tombstones_df = create_key_value_df(df.sparkSession, **dict.fromkeys(deleted))
    return Upsert(df.union(tombstones_df), ["key"], deletes=col("value").isNull())


def test_replace_append_and_upsert(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for df, keys in [
        (create_key_value_df(spark, a=1, b=1, c=1), []),
        (create_key_value_df(spark, b=2), ["b", "c"]),
    ]:
        with store.commit() as commit:
            commit.write(
                replaced=df, appended=Append(df), keyed=build_upsert(df, deleted=keys)
            )

    reopened = Store(spark, str(tmp_path))
    assert collect_sorted_tuples(reopened.read("replaced")) == [("b", 2)]
    assert collect_sorted_tuples(reopened.read("appended")) == [
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("c", 1),
    ]
    assert collect_sorted_tuples(reopened.read("keyed")) == [("a", 1), ("b", 2)]


def test_read_shuffles_only_partitions_written_by_multiple_commits(spark, capsys):
    day1, day2, day3 = (date(2024, 1, n) for n in (1, 2, 3))
    store = Store(spark)
    for rows in (
        [
            (day1, "a", 1),
            (day1, "b", None),
            (day2, "c", 1),
            (day2, "d", 1),
            (None, "e", 1),
        ],
        [(day2, "c", 2), (day2, "d", None), (None, "e", 2), (day3, "f", 2)],
    ):
        changes_df = create_df(spark, rows, "day date, key string, value long")
        with store.commit() as commit:
            commit.write(
                table=Upsert(changes_df, ["day", "key"], deletes=col("value").isNull())
            )

    current_df = store.read("table").drop("day")
    current_df.explain()
    unshuffled_plan, shuffled_plan = capsys.readouterr().out.split("Exchange")
    assert "FileScan" in unshuffled_plan and "PartitionFilters: [NOT" in shuffled_plan
    assert collect_sorted_tuples(current_df) == [("a", 1), ("c", 2), ("e", 2), ("f", 2)]


def test_failed_commit_is_rolled_back(spark, tmp_path):
    publish(create_key_value_df(spark, a=1), "table", str(tmp_path))
    store = Store(spark, str(tmp_path))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.write(
            table=Append(create_key_value_df(spark, b=2)),
            other=create_key_value_df(spark, c=3),
        )
        commit.progress["step"] = 1
        assert commit.read("table").count() == 2
        raise InterruptedError

    for reader in (store, Store(spark, str(tmp_path))):
        assert (reader.table_names, reader.progress) == (["table"], {})
        assert collect_sorted_tuples(reader.read("table")) == [("a", 1)]


def test_reader_keeps_snapshot_after_overwrite(spark, tmp_path):
    first_df = publish(create_key_value_df(spark, a=1), "table", str(tmp_path))
    second_df = publish(create_key_value_df(spark, a=2), "table", str(tmp_path))
    assert (collect_sorted_tuples(first_df), collect_sorted_tuples(second_df)) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_concurrent_write_raises(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another job"), Store(
        spark, str(tmp_path)
    ).commit():
        publish(create_key_value_df(spark, a=1), "table", str(tmp_path))


def test_compaction_preserves_rows_and_deletes(spark, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 2)
    store = Store(spark)
    for n in range(6):
        df = create_key_value_df(spark, latest=n, **{f"k{n}": n}).coalesce(1)
        with store.commit() as commit:
            commit.write(
                keyed=build_upsert(df, deleted=["k0"] if n == 4 else []), log=Append(df)
            )
    assert collect_sorted_tuples(store.read("keyed")) == [
        *((f"k{n}", n) for n in range(1, 6)),
        ("latest", 5),
    ]
    assert store.read("log").count() == 12
    assert len({path.rsplit("/", 1)[0] for path in store.read("log").inputFiles()}) == 2


def test_reading_missing_table_requires_schema(spark):
    store = Store(spark)
    assert store.path.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert store.read("absent", "key string").dtypes == [("key", "string")]
    with pytest.raises(ValueError, match="no table 'absent'"):
        store.read("absent")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        ensure_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
