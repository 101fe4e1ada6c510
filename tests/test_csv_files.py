"""Tests for reading directories of raw CSV files."""

import gzip
import os
from datetime import timedelta

import pytest

from skygauge.findings import DataQualityError
from skygauge.sources.csv_files import read_feed_files, read_station_files
from skygauge.sources.inputs import InputTables
from skygauge.sources.tables import SCHEMAS
from skygauge.weather.feed import Feed
from tests.helpers import parse_ts, collect_sorted_rows, settings, write_lines


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    north_path = write_lines(
        tmp_path / "far north+/temperature_q2.csv",
        ["datetime,A,B_Town", "2017-06-01 00:00:00,1,2"],
    )
    write_lines(
        tmp_path / "south/humidity.csv",
        ["datetime,B_Town,C", "2017-06-01 00:00:00,3,4"],
    )
    (tmp_path / "pressure.csv.gz").write_bytes(
        gzip.compress(b"datetime,C\r\n2017-06-01 00:00:00,5\r\n")
    )
    write_lines(
        tmp_path / "temperature_notes.txt", ["datetime,X", "2017-06-01 00:00:00,6"]
    )
    os.utime(north_path, (1_489_285_800, 1_489_285_800))

    lines_df = read_feed_files(spark, str(tmp_path))
    assert lines_df.dtypes == spark.createDataFrame([], SCHEMAS["feed_lines"]).dtypes
    assert collect_sorted_rows(
        Feed(lines_df).numbers(), "value", "city", "metric", "network"
    ) == [
        (1.0, "A", "temperature", "far north+"),
        (2.0, "B Town", "temperature", "far north+"),
        (3.0, "B Town", "humidity", "south"),
        (4.0, "C", "humidity", "south"),
        (5.0, "C", "pressure", ""),
    ]
    assert collect_sorted_rows(lines_df, "delivered_at")[0] == (
        parse_ts("2017-03-12 02:30"),
    )


@pytest.mark.usefixtures("either_scale")
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["datetime,A"] + [
        f"{parse_ts('2017-01-01') + timedelta(hours=n)},{n}" for n in range(400)
    ]
    path = write_lines(tmp_path / "temperature.csv", lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        actual = collect_sorted_rows(
            read_feed_files(spark, path), "line_no", "line", "metric"
        )
    assert actual == [(n, line, "temperature") for n, line in enumerate(lines)]


def test_file_names_are_case_insensitive_and_unknown_metrics_are_logged(
    spark, tmp_path, caplog
):
    for name in ("Humidity.csv", "pressure.CSV", "temps_2017.csv"):
        write_lines(tmp_path / name, ["datetime,A", "2017-06-01 00:00:00,1"])
    readings_df = Feed(
        InputTables(spark, feed_lines=str(tmp_path)).feed_lines
    ).numbers()
    assert collect_sorted_rows(readings_df, "metric") == [("humidity",), ("pressure",)]
    assert "temps_2017.csv" in caplog.text


def test_file_ids_are_stable_when_new_files_arrive(spark, tmp_path):
    write_lines(tmp_path / "temperature_2.csv", ["datetime,A"])
    [original_row] = collect_sorted_rows(
        read_feed_files(spark, str(tmp_path)), "line", "file_id"
    )
    write_lines(tmp_path / "temperature_1.csv", ["datetime,B"])
    assert (
        collect_sorted_rows(read_feed_files(spark, str(tmp_path)), "line", "file_id")[0]
        == original_row
    )


def test_station_files_are_ordered_by_name(spark, tmp_path):
    write_lines(tmp_path / "2017.csv", ["later"])
    write_lines(tmp_path / "2016.csv", ["earlier", ""])
    lines_df = read_station_files(spark, str(tmp_path))
    actual = collect_sorted_rows(lines_df, "file_id", "line_no", "line")
    assert actual == [(1, 0, "earlier"), (1, 1, ""), (2, 0, "later")]


def test_station_csv_is_parsed_in_strict_mode(spark, tmp_path):
    valid_lines = ["City,Latitude,Longitude", " Alpha ,45.5,-122.6"]
    write_lines(tmp_path / "stations.csv", valid_lines)
    assert collect_sorted_rows(InputTables(spark, str(tmp_path)).stations) == [
        ("Alpha", 45.5, -122.6)
    ]
    duplicates_path = write_lines(tmp_path / "twice.csv", [*valid_lines, "Alpha,1,2"])
    with pytest.raises(DataQualityError):
        collect_sorted_rows(
            InputTables(spark, str(tmp_path), stations=duplicates_path).stations
        )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="readings"):
        InputTables(spark, str(tmp_path)).path("readings")
