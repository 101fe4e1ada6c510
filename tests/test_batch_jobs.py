"""Test that batch jobs write the same tables regardless of reruns, crashes and batch boundaries."""

import gzip
import itertools
import json
import os
from pathlib import Path

import pytest

from skygauge.findings import DataQualityError
from skygauge.jobs import ingest, manifest, station_table
from skygauge.sinks.table import StoredTable
from skygauge.sources.csv_files import (
    MANIFEST_SCHEMA,
    read_feed_files,
    read_station_files,
)
from skygauge.sources.deliveries import FeedFolder, FeedTable
from tests.helpers import (
    Stopped,
    parse_ts,
    box,
    make_feed_file,
    collect_sorted_rows,
    crash_before_commit,
    table,
    write_lines,
)

# The corrupt cells and lines are synthetic test data.
JUNE_FEED = make_feed_file(
    1,
    "temperature",
    [
        "datetime,A,B",
        "2017-06-01 00:00:00,280,284590",
        "2017-06-01 01:00:00,ERR,855",
        "?",
    ],
)
JULY_FEED = make_feed_file(2, "humidity", ["datetime,B,A", "2017-07-01 00:00:00,55,"])
EXPECTED_INGESTED_ROWS = [
    ("A", parse_ts("2017-06-01"), "temperature", 280.0, False, 2017, 6),
    ("B", parse_ts("2017-06-01"), "temperature", 284.59, True, 2017, 6),
    ("B", parse_ts("2017-07-01"), "humidity", 55.0, False, 2017, 7),
]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def countries(spark):
    return spark.createDataFrame(
        [("A", "Land"), ("B", "Land")], "city string, country string"
    )


def make_feed_table(spark, rows):
    return FeedTable(table(spark, "feed_lines", rows))


def open_stored_table(spark, folder, name):
    return StoredTable(spark, f"{folder}/{name}")


@pytest.mark.parametrize(
    "stop_at", ["readings_files/", "readings_quarantine/", "readings/"]
)
def test_ingest_writes_each_cell_exactly_once_after_crash(spark, folder, stop_at):
    with crash_before_commit(stop_at), pytest.raises(Stopped):
        ingest.ingest_readings(make_feed_table(spark, JUNE_FEED), folder)
    combined_feed = make_feed_table(spark, JUNE_FEED + JULY_FEED)
    for _ in range(2):
        assert (
            collect_sorted_rows(ingest.ingest_readings(combined_feed, folder))
            == EXPECTED_INGESTED_ROWS
        )
    assert open_stored_table(spark, folder, "readings").partitions() == {
        (2017, 6),
        (2017, 7),
    }
    quarantine = open_stored_table(spark, folder, "readings_quarantine").read()
    assert collect_sorted_rows(quarantine, "city", "text", "reason") == [
        (None, "?", "bad_timestamp"),
        ("A", "ERR", "not_a_number"),
        ("B", "855", "out_of_range"),
    ]


def test_resuming_incomplete_batch_fails_when_files_are_missing(spark, folder):
    with crash_before_commit("readings/"), pytest.raises(Stopped):
        ingest.ingest_readings(make_feed_table(spark, JUNE_FEED), folder)
    with pytest.raises(DataQualityError, match="gone"):
        ingest.ingest_readings(make_feed_table(spark, JULY_FEED), folder)


def test_folder_ingest_skips_already_loaded_files(spark, tmp_path):
    input_dir = tmp_path / "in [1]"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    assert ingest.ingest_readings(
        FeedFolder(spark, str(input_dir)), output_dir
    ).isEmpty()
    june_file = input_dir / "temperature.csv.gz"
    june_file.write_bytes(
        gzip.compress("\n".join(row[-1] for row in JUNE_FEED).encode())
    )
    ingest.ingest_readings(FeedFolder(spark, str(input_dir)), output_dir)
    # Corrupt the file but preserve its size and mtime so it looks unchanged in a directory listing.
    original_stat = june_file.stat()
    june_file.write_bytes(bytes(original_stat.st_size))
    os.utime(june_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_lines(input_dir / "50% {south}/humidity.csv", [row[-1] for row in JULY_FEED])
    assert (
        collect_sorted_rows(
            ingest.ingest_readings(FeedFolder(spark, str(input_dir)), output_dir)
        )
        == EXPECTED_INGESTED_ROWS
    )


def test_manifest_load_assigns_metrics_and_reports_status_of_every_file(
    spark, tmp_path, caplog
):
    files = {
        "temps_2017.txt": ("temperature", [row[-1] for row in JUNE_FEED]),
        "pressure.csv": (
            "weather_description",
            ["datetime,A,B", "2017-06-01 00:00:00,fog"],
        ),
        "bare": ("humidity", ["datetime,A"]),
        "headless.csv": ("humidity", ["2017-06-01 00:00:00,50"]),
        "gusts.csv": ("wind", ["datetime,A", "2017-06-01 00:00:00,50"]),
    }
    for name, (_, lines) in files.items():
        write_lines(tmp_path / "in" / name, lines)
    write_lines(tmp_path / "in/humidity.csv", [row[-1] for row in JULY_FEED])
    entries = [(name, metric) for name, (metric, _) in files.items()] + [
        ("lost.csv", "pressure")
    ]
    manifest_df = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    assert collect_sorted_rows(
        manifest.load_by_manifest(f"{tmp_path}/in", manifest_df, f"{tmp_path}/out")
    ) == [
        ("bare", "humidity", "loaded", 0, 0, None),
        ("gusts.csv", "wind", "unknown_metric", 0, 0, None),
        ("headless.csv", "humidity", "no_header", 0, 0, None),
        ("humidity.csv", None, "not_in_manifest", 0, 0, None),
        ("lost.csv", "pressure", "missing", 0, 0, None),
        ("pressure.csv", "weather_description", "loaded", 2, 2, None),
        ("temps_2017.txt", "temperature", "loaded", 2, 2, pytest.approx(282.295)),
    ]
    assert "files left unloaded" in caplog.text


def test_conditions_ingest_preserves_empty_cells_and_duplicate_lines(spark, folder):
    line = "2017-04-01 00:00:00,sky is clear"
    rows = make_feed_file(
        3, "weather_description", ["datetime,A,B", line, line, "soon,fog,fog"]
    )
    feed = make_feed_table(
        spark, rows + make_feed_file(4, "weather_description", [line]) + JUNE_FEED
    )
    for _ in range(2):
        actual = collect_sorted_rows(
            ingest.ingest_conditions(feed, folder), "city", "description", "is_clear"
        )
        assert actual == 2 * [("A", "sky is clear", True)] + 2 * [("B", None, False)]
    quarantine = open_stored_table(spark, folder, "conditions_quarantine").read()
    assert collect_sorted_rows(quarantine, "file_id", "reason") == [
        (3, "bad_timestamp"),
        (4, "no_header"),
    ]


HOUR_0 = "2017-06-01 00:00:00"
HOUR_1 = "2017-06-01 01:00:00"
REDELIVERIES = [
    make_feed_file(
        9, "pressure", ["datetime,A,B", f"{HOUR_0},1,2", f"{HOUR_1},3,4"], "2017-07-01"
    ),
    make_feed_file(
        5, "pressure", ["datetime,B,A", f"{HOUR_0},,5", f"{HOUR_1},6,7"], "2017-08-01"
    ),
    make_feed_file(
        6,
        "pressure",
        ["datetime,A,A", f"{HOUR_1},12,11", f"{HOUR_1},9,8"],
        "2017-08-01",
    ),
]
EXPECTED_MERGED_ROWS = [
    ("A", "pressure", parse_ts(HOUR_0), 5.0, 5, 2),
    ("A", "pressure", parse_ts(HOUR_1), 8.0, 6, 3),
    ("B", "pressure", parse_ts(HOUR_0), 2.0, 9, 1),
    ("B", "pressure", parse_ts(HOUR_1), 6.0, 5, 2),
]


def test_station_upsert_is_idempotent_and_ignores_stale_updates(spark, folder):
    stations = table(spark, "stations", [("Stays", 1.0, 1.0), ("Moves", 1.0, 1.0)])
    places = table(spark, "places", [(1, 0.0, 0.0, "Low"), (2, 50.0, 50.0, "High")])
    zones = table(spark, "zones", [(1, "UTC", [box(0, 0, 10, 10)])])
    csv_lines = ["-", "Moves,49,49", "Stays,1.0,1", "New,2,2", "Bad,91,0"]
    newer_rows = [(2, n, line) for n, line in enumerate(csv_lines)]
    older_rows = [(1, 0, "-"), (1, 1, "Moves,3,3")]
    for rows in (newer_rows, newer_rows, older_rows):
        updates = table(spark, "station_lines", rows)
        merged = station_table.upsert_stations(stations, updates, places, zones, folder)
        assert collect_sorted_rows(merged) == [
            ("Moves", 49.0, 49.0, "High", None, "moved"),
            ("New", 2.0, 2.0, "Low", "UTC", "inserted"),
            ("Stays", 1.0, 1.0, "Low", "UTC", "unchanged"),
        ]
    quarantine = open_stored_table(spark, folder, "stations_quarantine").read()
    assert collect_sorted_rows(quarantine) == [("2", 4, "Bad,91,0", "bad_coordinate")]


def test_single_batch_and_incremental_upserts_produce_same_tables(spark, tmp_path):
    stations = table(spark, "stations", [("Old", 1.0, 1.0)])
    lookup_tables = table(spark, "places", [(1, 0.0, 0.0, "Land")]), table(
        spark, "zones", []
    )
    january_file = write_lines(
        tmp_path / "in/2017-01.csv", ["-", "Newtown,10,10", "Bad,91,0"]
    )
    february_file = write_lines(
        tmp_path / "in/2017-02.csv", ["-", "Newtown,20,20", "Worse,92,0"]
    )

    def run_upserts(output_name, *paths):
        for path in paths:
            updates = read_station_files(spark, path)
            output_dir = f"{tmp_path}/{output_name}"
            merged = station_table.upsert_stations(
                stations, updates, *lookup_tables, output_dir
            )
        quarantine = open_stored_table(spark, output_dir, "stations_quarantine").read()
        return collect_sorted_rows(merged, "city", "lat"), collect_sorted_rows(
            quarantine, "file", "line"
        )

    bad_lines = [("2017-01.csv", "Bad,91,0"), ("2017-02.csv", "Worse,92,0")]
    expected = [("Newtown", 20), ("Old", 1)], bad_lines
    assert run_upserts("together", f"{tmp_path}/in") == expected
    assert run_upserts("apart", january_file, february_file, january_file) == expected
