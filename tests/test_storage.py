from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from forecourt import storage
from forecourt.plans import exploration, exploration_sql
from forecourt.reporting import capture_reports
from forecourt.sources import catalog
from forecourt.sources.catalog import publish_table
from forecourt.sources.stepwise import AppendedTable, CopyOnWriteTable
from forecourt.streaming import monitors, monitors_sql
from tests.support import assert_matches_sql


def session_without_a_shared_folder(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoints_are_written_to_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert storage.checkpoint(spark.range(3)).count() == 3
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert storage.new_scratch_path(spark, "anything").startswith(str(checkpoint_dir))


def test_iterative_joins_keep_size_estimates_bounded_and_delete_stale_copies(spark):
    df = spark.range(10)
    owned_folders = storage.OwnFolders(spark)
    files = []
    for _ in range(3):
        df = storage.materialise_to_storage(df.join(df, "id"), owned_folders)
        files.append(df.inputFiles()[0])
    assert [storage.exists(spark, file) for file in files] == [False, False, True]
    assert df.count() == 10
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(session_without_a_shared_folder(master))


def test_local_session_reuses_temporary_folder():
    session = session_without_a_shared_folder("local[2]")
    assert storage.shared_folder(session) == storage.shared_folder(session)


def test_cached_json_is_computed_once_and_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "a b" / "value.json")
    assert storage.load_or_compute_json(spark, path, lambda: {"é": 2**70}) == {
        "é": 2**70
    }
    assert storage.load_or_compute_json(spark, path, dict) == {"é": 2**70}
    with pytest.raises(FileExistsError):
        storage.write_json(spark, path, {})


def test_unfinished_folder_is_reused_until_run_completes(spark):
    with pytest.raises(ConnectionError), storage.unfinished_folder(
        spark, "search"
    ) as interrupted_dir:
        raise ConnectionError
    with storage.unfinished_folder(spark, "search") as resumed_dir:
        assert resumed_dir == interrupted_dir
    with storage.unfinished_folder(spark, "search") as new_dir:
        assert new_dir != interrupted_dir


def test_append_only_writes_are_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    table = AppendedTable(spark, str(tmp_path), spark.range(0).schema)
    for step in (0, 0, 10):
        table.write(step, spark.range(step, step + 1))
    monkeypatch.setattr(storage.OwnFolders, "rename", Mock(side_effect=ConnectionError))
    with pytest.raises(ConnectionError):
        table.write(1, spark.range(1, 2))
    table.publish("appended")
    assert [table.has(step) for step in (0, 1, 10)] == [True, False, True]
    for df in (
        table.read(),
        spark.table("appended"),
        spark.read.parquet(str(tmp_path)),
    ):
        assert sorted(row.id for row in df.collect()) == [0, 10]


def test_cleanup_deletes_only_superseded_versions_from_current_run(spark, tmp_path):
    table_dir = tmp_path / "it's here"

    def open_table():
        return CopyOnWriteTable(spark, "revised", str(table_dir), spark.range(0).schema)

    open_table().write(0, spark.range(2), col("id") % 2)
    table = open_table()
    with capture_reports() as reports:
        for step, value in enumerate([3, 4, 6, 8, 10], start=1):
            table.write(step, spark.range(value, value + 1), col("id") % 2)
    [stale_dir] = reports["folders that revised no longer needs"]
    assert stale_dir.endswith("/step=0")
    table.publish()
    assert sorted(path.name.split("=")[1] for path in table_dir.glob("step=*")) == [
        "0",
        "1",
        "4",
        "5",
    ]
    assert sorted(row.id for row in spark.table("revised").collect()) == [3, 10]


def test_published_table_defaults_to_warehouse_and_stays_registered_during_replace(
    spark, tmp_path, monkeypatch
):
    [first_file] = publish_table(
        spark.range(1, numPartitions=1), "published"
    ).inputFiles()
    assert "/warehouse/" in first_file
    with monkeypatch.context() as patched, capture_reports() as reports:
        patched.setattr(catalog, "release_name", Mock(side_effect=AssertionError))
        replacement_df = publish_table(
            spark.range(3), "published", str(tmp_path / "it's here")
        )
    assert replacement_df.count() == spark.table("published").count() == 3
    assert all(tmp_path.name in file for file in replacement_df.inputFiles())
    assert reports["folders that published no longer needs"][0].endswith(
        first_file.split("/")[-2]
    )
    assert publish_table(spark.range(1).toDF("other"), "published").first().other == 0


def test_managed_table_is_not_replaced(spark):
    spark.range(2).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        publish_table(spark.range(5), "precious")
    assert spark.table("precious").count() == 2


def test_jobs_and_streams_read_from_catalog_database(spark, small):
    spark.sql("CREATE DATABASE dealer")
    for name in ("listings", "listing_feed"):
        df = spark.read.parquet(f"{small}/{name}.parquet").withColumnRenamed(
            "transmission", "Transmission"
        )
        df.write.saveAsTable(f"dealer.{name}")
    assert_matches_sql(
        exploration.explore_listings(spark, "catalog:dealer"),
        small,
        exploration_sql.EXPLORE_LISTINGS,
    )
    assert_matches_sql(
        monitors.stream_mean_price(spark, "catalog:dealer"),
        small,
        monitors_sql.WEEKLY_MEAN_PRICES,
    )
