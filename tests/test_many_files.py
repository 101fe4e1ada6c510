"""Test that loading many small files avoids redundant directory listings and reads."""

from unittest import mock

import pytest
from skygauge.jobs.manifest import load_by_manifest
from skygauge.operators.joins import BROADCAST_LIMIT_SETTING
from skygauge.sinks.table import StoredTable
from skygauge.sources import csv_files
from skygauge.weather.feed import Feed
from tests.helpers import collect_sorted_rows, settings, write_lines
from tests.work import work_done

LINES = ["datetime,A", "2017-06-01 00:00:00,280"]


def test_manifest_load_lists_and_reads_directory_once(spark, tmp_path, monkeypatch):
    entries = [("a", "temperature"), ("b", "weather_description")]
    for name, _ in entries:
        write_lines(tmp_path / "in" / name, LINES)
    for name in ("list_feed_files", "read_feed_files"):
        monkeypatch.setattr(csv_files, name, mock.Mock(wraps=getattr(csv_files, name)))
    manifest_df = spark.createDataFrame(entries, csv_files.MANIFEST_SCHEMA)
    load_report_df = load_by_manifest(f"{tmp_path}/in", manifest_df, f"{tmp_path}/out")
    assert (
        collect_sorted_rows(load_report_df, "status", "stored_rows")
        == [("loaded", 1)] * 2
    )
    assert (
        csv_files.list_feed_files.call_count
        == csv_files.read_feed_files.call_count
        == 1
    )


def load(spark, base_dir, files):
    for name, (_, lines) in files.items():
        if not (base_dir / "in" / name).exists():
            write_lines(base_dir / "in" / name, lines)
    entries = [(name, metric) for name, (metric, _) in files.items()]
    manifest_df = spark.createDataFrame(2 * entries, csv_files.MANIFEST_SCHEMA)
    return load_by_manifest(f"{base_dir}/in", manifest_df, f"{base_dir}/out")


def test_reports_status_of_malformed_files_across_incremental_loads(spark, tmp_path):
    # The corrupt lines are synthetic.
    first_batch = {
        "late_header": (
            "temperature",
            [LINES[1], "", *LINES, "datetime,B,C", LINES[1]],
        ),
        "no_metric": (None, LINES),
        "no_byte": ("humidity", []),
    }
    second_batch = {
        "headless": ("weather_description", LINES[1:]),
        "headless_gusts": ("wind", LINES[1:]),
        "no_city": ("pressure", ["datetime", LINES[1]]),
        "short": ("weather_description", ["datetime,A,A,B", "2017-06-01 00:00:00,fog"]),
    }
    load(spark, tmp_path, first_batch)
    assert collect_sorted_rows(load(spark, tmp_path, first_batch | second_batch)) == [
        ("headless", "weather_description", "no_header", 0, 0, None),
        ("headless_gusts", "wind", "no_header", 0, 0, None),
        ("late_header", "temperature", "loaded", 3, 1, 280),
        ("no_byte", "humidity", "missing", 0, 0, None),
        ("no_city", "pressure", "loaded", 0, 0, None),
        ("no_metric", None, "unknown_metric", 0, 0, None),
        ("short", "weather_description", "loaded", 3, 2, None),
    ]
    for table_name, expected_row in {
        "readings": (1, "bad_timestamp"),
        "conditions": (0, "no_header"),
    }.items():
        quarantine_df = StoredTable(
            spark, f"{tmp_path}/out/{table_name}_quarantine"
        ).read()
        assert collect_sorted_rows(quarantine_df, "line_no", "reason") == [expected_row]


def test_unpivot_does_not_rescan_source_files(spark, tmp_path):
    write_lines(tmp_path / "temperature.csv", LINES)
    readings_df = Feed(csv_files.read_feed_files(spark, str(tmp_path))).numbers()
    assert not [path for path in readings_df.inputFiles() if path.endswith(".csv")]
    assert collect_sorted_rows(readings_df, "line_no", "city", "value") == [
        (1, "A", 280.0)
    ]


def test_line_numbering_avoids_full_shuffle_when_file_list_exceeds_broadcast_limit(
    spark, tmp_path
):
    file_contents = [
        [f"{file_index}-{n}" for n in range(90 + file_index)]
        for file_index in range(30)
    ]
    for file_index, lines in enumerate(file_contents):
        write_lines(tmp_path / f"temperature_{file_index}.csv", lines)
    low_limit_settings = {
        BROADCAST_LIMIT_SETTING: "500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "32",
    }
    with settings(spark, low_limit_settings), work_done(spark) as spark_metrics:
        actual = collect_sorted_rows(
            csv_files.read_feed_files(spark, str(tmp_path)), "line_no", "line"
        )
    assert actual == sorted(
        numbered_line for lines in file_contents for numbered_line in enumerate(lines)
    )
    assert spark_metrics["shuffled"] < len(actual) / 10
