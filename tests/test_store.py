"""Loads are published atomically: readers see all of a load's changes or none of them."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from starmill.schemas import Table
from starmill.session import run_concurrently
from starmill.sources import scratch
from starmill.sources.files import HadoopFileSystem
from starmill.sources.store import MAX_PENDING_UPSERTS, Store
from tests.support import to_multiset, create_df

STOCK = Table("stock", dict(id="string", n="int"), natural_key=("id",))
PARTITIONED_BY_SIZE = Table("by_size", STOCK.declared, folders={"tens": "n DIV 10"})
PARTITIONED_BY_ID_LENGTH = replace(STOCK, folders={"id_length": "length(id)"})


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.load() as load:
        load.replace(STOCK, create_df(spark, STOCK, [("a", 1), ("b", 2)]))
        load.notes["bookmark"] = 1
    return store


def test_failed_load_leaves_tables_and_metadata_unchanged(spark, store):
    with pytest.raises(InterruptedError), store.load() as load:
        load.replace(STOCK, create_df(spark, STOCK, [("z", 9)]))
        load.notes["bookmark"] = 2
        assert to_multiset(load.read(STOCK)) == to_multiset([("z", 9)])
        raise InterruptedError
    assert to_multiset(store.read(STOCK)) == to_multiset([("a", 1), ("b", 2)])
    assert store.snapshot().notes == {"bookmark": 1}
    assert len(store.superseded_folders()) == 1


def test_snapshot_remains_readable_after_full_refresh(spark, store):
    old_snapshot = store.snapshot()
    with store.load(fresh=True) as load:
        load.replace(
            PARTITIONED_BY_SIZE, create_df(spark, PARTITIONED_BY_SIZE, [("z", 9)])
        )
    assert (list(store.snapshot().tables), store.snapshot().notes) == (["by_size"], {})
    assert to_multiset(old_snapshot.read(STOCK)) == to_multiset([("a", 1), ("b", 2)])


def test_manifests_are_listed_only_once_across_loads(spark, store, monkeypatch):
    reader = Store(spark, store.files.root)
    assert reader.snapshot().version == store.snapshot().version == 1
    monkeypatch.delattr(HadoopFileSystem, "last")
    for bookmark in range(2, 6):
        with store.load() as load:
            load.notes["bookmark"] = bookmark
    assert reader.snapshot().notes == {"bookmark": 5}


def test_default_applies_to_missing_column_but_not_to_nulls(spark, store):
    table = Table("counted", STOCK.declared, defaults={"n": 1})
    df = create_df(spark, STOCK, [("a", None)])
    with store.load() as load:
        assert to_multiset(load.append(table, df)) == to_multiset([("a", None)])
        assert to_multiset(load.append(table, df.drop("n"))) == to_multiset([("a", 1)])


def test_concurrent_writer_that_commits_second_fails(store):
    with pytest.raises(FileExistsError), store.load() as slow_load:
        slow_load.notes["bookmark"] = "slow"
        with store.load() as fast_load:
            fast_load.notes["bookmark"] = "fast"
    assert store.snapshot().notes == {"bookmark": "fast"}


@pytest.mark.parametrize("rewritten", [True, False])
def test_upserts_apply_in_order_before_and_after_compaction(
    spark, store, monkeypatch, rewritten
):
    monkeypatch.setattr(
        "starmill.sources.store.REWRITE_SHARE", 0 if rewritten else 1000
    )
    expected, initial_folders = {"a": 1, "b": 2}, store.snapshot().tables["stock"][
        "folders"
    ]
    for batch_id in range(MAX_PENDING_UPSERTS + 1):
        batch = {
            "a": None if batch_id % 2 else batch_id,
            f"new {batch_id % 3}": batch_id,
        }
        with store.load() as load:
            load.upsert(
                STOCK, create_df(spark, STOCK, batch.items()), removed="n IS NULL"
            )
        expected = {key: n for key, n in (expected | batch).items() if n is not None}
        assert to_multiset(store.read(STOCK)) == to_multiset(expected.items())
    manifest_entry = store.snapshot().tables["stock"]
    assert len(manifest_entry["upserts"]) == (1 if rewritten else 2)
    assert (manifest_entry["folders"] != initial_folders) == rewritten


@pytest.mark.parametrize("rewritten", [True, False])
def test_partition_read_scans_only_its_own_upserts(
    spark, store, monkeypatch, rewritten
):
    monkeypatch.setattr(
        "starmill.sources.store.REWRITE_SHARE", 0 if rewritten else 1000
    )
    monkeypatch.setattr("starmill.sources.store.MAX_PENDING_UPSERTS", 3)
    expected = {"a": 1, "b": 2}
    with store.load() as load:
        load.compact(PARTITIONED_BY_ID_LENGTH)
        for batch in [
            {"a": 3, "cc": 4},
            {"a": None, "cc": 5},
            {"dd": 6},
            {"a": 7, "dd": None},
        ]:
            load.upsert(
                PARTITIONED_BY_ID_LENGTH,
                create_df(spark, PARTITIONED_BY_ID_LENGTH, batch.items()),
                removed="n IS NULL",
            )
            expected = {
                key: n for key, n in (expected | batch).items() if n is not None
            }
            partition_df = load.read_partitions(PARTITIONED_BY_ID_LENGTH, [1])
            assert to_multiset(partition_df) == to_multiset(
                row for row in expected.items() if len(row[0]) == 1
            )
            assert all("id_length=1" in file for file in partition_df.inputFiles())
    assert to_multiset(
        load.read(PARTITIONED_BY_ID_LENGTH, with_levels=True)
    ) == to_multiset([("a", 7, 1), ("b", 2, 1), ("cc", 5, 2)])


@pytest.mark.parametrize(
    "table, fault",
    [
        (PARTITIONED_BY_SIZE, "not partitioned by key"),
        (PARTITIONED_BY_ID_LENGTH, "compact"),
    ],
)
def test_upsert_rejects_partitioning_that_could_miss_existing_row(
    spark, store, table, fault
):
    with pytest.raises(ValueError, match=fault), store.load() as load:
        load.upsert(
            replace(table, natural_key=("id",)), create_df(spark, table, [("a", 30)])
        )


def test_partition_overwrite_preserves_files_of_other_partitions(spark, store):
    with store.load() as load:
        load.replace(
            PARTITIONED_BY_SIZE,
            create_df(spark, PARTITIONED_BY_SIZE, [("a", 1), ("b", 12), ("c", 112)]),
        )
    untouched_files = (
        store.snapshot().read_partitions(PARTITIONED_BY_SIZE, [11]).inputFiles()
    )
    with store.load() as load:
        load.append(
            PARTITIONED_BY_SIZE,
            create_df(spark, PARTITIONED_BY_SIZE, [("d", 13)]),
            replacing=[0, 1],
        )
    assert to_multiset(store.read(PARTITIONED_BY_SIZE)) == to_multiset(
        [("c", 112), ("d", 13)]
    )
    assert untouched_files and set(untouched_files) < set(
        store.read(PARTITIONED_BY_SIZE).inputFiles()
    )


@pytest.mark.parametrize(
    "table", [STOCK, PARTITIONED_BY_SIZE], ids=["plain", "partitioned"]
)
def test_accumulated_appends_are_compacted(spark, monkeypatch, table):
    monkeypatch.setattr("starmill.sources.store.MAX_PENDING_APPENDS", 4)
    store = Store(spark)
    rows = [(f"row {batch_id}", 10 + batch_id) for batch_id in range(9)]
    for row in rows:
        with store.load() as load:
            assert to_multiset(
                load.append(table, create_df(spark, table, [row]))
            ) == to_multiset([row])
    assert to_multiset(store.read(table)) == to_multiset(rows)
    assert len(store.snapshot().tables[table.name]["folders"]) <= 4


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scope_cleans_up_only_its_own_scratch_tables(spark):
    def create_scratch_file() -> Path:
        (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(file.removeprefix("file://"))

    unscoped_file = create_scratch_file()
    with scratch.working_scope():
        (scoped_file,) = run_concurrently(spark, [create_scratch_file])
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
