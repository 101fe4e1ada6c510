"""Test that table writes are atomic, idempotent and limited to the affected partitions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skygauge.filesystem import FileSystem
from skygauge.sinks.table import BatchId, StoredTable
from tests.helpers import Stopped, collect_sorted_rows, crash_before_commit


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table [1]"), ["year"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "year int, city string, n bigint"
    )


def test_append_is_idempotent_per_batch_id(stored, rows):
    for batch_id in (
        BatchId("load", 0),
        BatchId("load", 1),
        BatchId("load", 1),
        BatchId("load", 0),
    ):
        stored.append(rows((2016, "A", batch_id.number)), batch_id)
    stored.append(rows((2016, "A", 9)), BatchId("another writer", 0))
    assert collect_sorted_rows(stored.read()) == [
        (2016, "A", 0),
        (2016, "A", 1),
        (2016, "A", 9),
    ]


@pytest.mark.usefixtures("either_scale")
def test_upsert_rewrites_only_affected_partitions(stored, rows):
    stored.replace(rows((2016, "A", 1), (2017, "A", 2), (2017, "B", 3)))
    unaffected_paths = stored.folders([(2016,)])
    stored.upsert(rows((2017, "A", 20), (2018, "C", 4)), ["year", "city"])
    assert collect_sorted_rows(stored.read(), "n") == [(1,), (3,), (4,), (20,)]
    assert stored.folders([(2016,)]) == unaffected_paths


@pytest.mark.usefixtures("either_scale")
def test_merge_aggregates_existing_and_incoming_rows(stored, rows):
    def sum_by_key(combined_df):
        return combined_df.groupBy("year", "city").agg(F.sum("n").alias("n"))

    stored.replace(rows((2016, "B", 5)))
    updates_df = rows((2016, "A", 1), (2016, "A", 2))
    for batch_number in (0, 1, 1):
        stored.merge(
            updates_df, ["year", "city"], sum_by_key, BatchId("load", batch_number)
        )
    assert collect_sorted_rows(stored.read()) == [(2016, "A", 6), (2016, "B", 5)]


@pytest.mark.usefixtures("either_scale")
def test_only_new_keys_are_inserted(stored, rows):
    stored.insert_new(rows((2016, "A", 1), (2016, "A", 1)), ["city"])
    stored.insert_new(rows((2016, "A", 2), (2016, "B", 3)), ["city"])
    assert collect_sorted_rows(stored.read()) == [(2016, "A", 1), (2016, "B", 3)]


def test_uncommitted_write_is_not_visible_and_can_be_retried(spark, stored, rows):
    stored.replace(rows((2016, "A", 1)))
    with crash_before_commit("_commits"), pytest.raises(Stopped):
        stored.append(rows((2016, "B", 2)), BatchId("load"))
    reopened = StoredTable(spark, stored.path, ["year"])
    assert collect_sorted_rows(reopened.read()) == [(2016, "A", 1)]
    assert len(reopened.unused_folders()) == 1
    reopened.append(rows((2016, "B", 2)), BatchId("load"))
    assert collect_sorted_rows(stored.read()) == [(2016, "A", 1), (2016, "B", 2)]


def test_replace_preserves_existing_files_and_reader_snapshots(stored, rows):
    stored.replace(rows((2016, "A", 1)))
    snapshot_df = stored.read()
    unrelated_file = Path(stored.path, "notes.txt")
    unrelated_file.write_text("kept")
    stored.replace(rows((2017, "B", 2)))
    assert collect_sorted_rows(stored.read()) == [(2017, "B", 2)]
    assert collect_sorted_rows(snapshot_df) == [(2016, "A", 1)]
    assert unrelated_file.exists()


def test_compaction_preserves_partitioning_when_opened_by_path_only(
    spark, stored, rows
):
    for batch_number in range(3):
        stored.append(
            rows((2016, "A", batch_number), (2017, "B", batch_number)),
            BatchId("load", batch_number),
        )
    rows_before = collect_sorted_rows(stored.read())
    StoredTable(spark, stored.path).compact()
    assert [Path(partition_dir).name for partition_dir in stored.folders()] == [
        "year=2016",
        "year=2017",
    ]
    assert collect_sorted_rows(stored.read()) == rows_before
    assert stored.holds(BatchId("load", 2))


def test_empty_table_preserves_schema(stored, rows):
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.replace(rows())
    assert stored.read().columns == ["year", "city", "n"]
    assert stored.read().isEmpty()


def test_marker_file_is_never_overwritten(spark, tmp_path):
    fs = FileSystem(spark)
    path = str(tmp_path / "marker.json")
    fs.create_json(path, {"writer": "first"})
    with pytest.raises(FileExistsError):
        fs.create_json(path, {"writer": "second"})
    assert fs.read_json(path) == {"writer": "first"}
