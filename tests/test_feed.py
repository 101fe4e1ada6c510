"""Tests for unpivoting and auditing wide files. Corrupt lines and cells are synthetic."""

import pytest

from skygauge.findings import DataQualityError
from skygauge.functions.plausibility import NUMERIC_METRICS
from skygauge.sources.inputs import InputTables
from skygauge.weather import clear_sky, feed_audit
from skygauge.weather.feed import Feed, parse_file_headers
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    parse_ts,
    make_feed_file,
    make_reading,
    collect_sorted_rows,
    settings,
    table,
)

RAGGED_FEED = make_feed_file(
    1,
    "temperature",
    [
        "2017-06-01 18:00:00,279,",
        "datetime,Alpha, Beta_Town ",
        "2017-06-01 19:00:00,280,290,300",
        "datetime,Other,Order",
        "2017-06-01 19:00:00,284590",
        "2017-06-31 20:00:00,281,291",
        "",
        "2017-06-01 21:00:00,n/a, 999999 ",
        "2017-06-01 22:00:00,datetime,292",
    ],
)
HEADERLESS_FEED = make_feed_file(2, "humidity", ["2017-06-01 19:00:00,50"])


@pytest.fixture
def feed(spark):
    return Feed(table(spark, "feed_lines", reversed(RAGGED_FEED + HEADERLESS_FEED)))


@pytest.mark.usefixtures("either_scale")
def test_data_lines_unpivot_to_one_cell_per_column_of_first_header(feed):
    assert collect_sorted_rows(
        feed.graded_cells(), "line_no", "city", "grade", "value"
    ) == [
        (0, "Alpha", "valid", 279.0),
        (0, "Beta Town", "empty", None),
        (2, "Alpha", "valid", 280.0),
        (2, "Beta Town", "valid", 290.0),
        (4, "Alpha", "repaired", 284.59),
        (4, "Beta Town", "empty", None),
        (7, "Alpha", "junk", None),
        (7, "Beta Town", "rejected", None),
    ]


def test_numbers_are_not_range_checked_or_repaired(feed):
    assert collect_sorted_rows(feed.numbers(), "value") == [
        (279,),
        (280,),
        (290,),
        (284590,),
        (999999,),
    ]


def test_unparseable_lines_have_rejection_reason(feed):
    bad_lines_df = feed.cells_and_bad_lines(NUMERIC_METRICS).dropna(subset="fault")
    assert collect_sorted_rows(bad_lines_df, "file_id", "line_no", "fault") == [
        (1, 5, "bad_timestamp"),
        (1, 6, "bad_timestamp"),
        (2, 0, "no_header"),
    ]


@pytest.mark.parametrize("label", ["humidity", "wind"])
def test_header_row_determines_metric_and_network(spark, label):
    header, _ = make_feed_file(1, "pressure", ["datetime,A", ""])
    _, line = make_feed_file(1, label, ["", "2017-06-01 00:00:00,5"], network="south")
    readings_df = Feed(table(spark, "feed_lines", [header, line])).numbers()
    assert collect_sorted_rows(readings_df, "network", "metric", "value") == [
        ("north", "pressure", 5.0)
    ]


def test_pushes_metric_filter_to_scan_and_month_filter_below_join(spark, sample_dir):
    with settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        spring_df = clear_sky.filter_months(
            Feed(InputTables(spark, sample_dir).feed_lines).descriptions()
        )
        above_join, _, below_join = (
            spring_df._jdf.queryExecution().executedPlan().toString().partition("Join")
        )
    assert (
        "EqualTo(metric,weather_description)"
        in below_join.partition("PushedFilters")[2]
    )
    assert "month(" in below_join and "month(" not in above_join


def test_descriptions_preserve_raw_text_and_empty_cells(spark):
    lines = ["datetime,A,B,C,D", "2017-04-01 00:00:00, Sky is Clear , ,"]
    feed = Feed(
        table(spark, "feed_lines", make_feed_file(1, "weather_description", lines))
    )
    assert collect_sorted_rows(feed.descriptions(), "city", "description") == [
        ("A", " Sky is Clear "),
        ("B", " "),
        ("C", None),
        ("D", None),
    ]


def test_file_audit_counts_each_line_once(feed):
    assert collect_sorted_rows(feed_audit.audit_files(feed)) == [
        (
            1,
            2,
            3,
            4,
            2,
            1,
            1,
            1,
            parse_ts("2017-06-01 18:00"),
            parse_ts("2017-06-01 21:00"),
        ),
        (
            2,
            0,
            0,
            1,
            0,
            0,
            1,
            0,
            parse_ts("2017-06-01 19:00"),
            parse_ts("2017-06-01 19:00"),
        ),
    ]


def test_strict_audit_accepts_only_well_formed_files(spark, feed):
    with pytest.raises(DataQualityError, match="malformed"):
        feed_audit.audit_files(feed, strict=True)
    valid_df = table(spark, "feed_lines", make_feed_file(1, "pressure", ["datetime,A"]))
    assert feed_audit.audit_files(Feed(valid_df), strict=True).count() == 1


def test_cell_audit_counts_by_grade(feed):
    assert collect_sorted_rows(feed_audit.audit_cells(feed)) == [
        ("north", "temperature", "Alpha", 0, 1, 2, 1, 0),
        ("north", "temperature", "Beta Town", 2, 0, 1, 0, 1),
    ]


def test_finds_stations_missing_from_headers(spark, feed):
    stations_df = table(
        spark, "stations", [("Beta Town", 0.0, 0.0), ("alpha", 0.0, 0.0)]
    )
    metrics = ["temperature", "humidity"]
    assert collect_sorted_rows(
        feed_audit.find_missing_stations(stations_df, feed.headers(), metrics)
    ) == [
        ("humidity", "Beta Town"),
        ("humidity", "alpha"),
        ("temperature", "alpha"),
    ]
    with pytest.raises(DataQualityError):
        feed_audit.find_missing_stations(
            stations_df, feed.headers(), metrics, strict=True
        )


def test_detects_header_changes_in_delivery_order(spark):
    lines = make_feed_file(9, "pressure", ["datetime,A,B_C,D"], delivered="2017-01-01")
    lines += make_feed_file(
        3, "pressure", ["datetime, A,B C ,D"], delivered="2017-02-01"
    )
    lines += make_feed_file(
        4, "pressure", ["datetime,A,B_C,E,A"], delivered="2017-02-01"
    )
    lines += make_feed_file(5, "pressure", ["datetime,X"], network="south")
    assert collect_sorted_rows(
        feed_audit.detect_header_changes(
            parse_file_headers(table(spark, "feed_lines", lines))
        )
    ) == [
        (4, "A", 3, "moved", 1, 4),
        (4, "D", 3, "removed", 3, None),
        (4, "E", 3, "added", None, 3),
    ]


def test_reading_is_archived_only_if_feed_has_numeric_value(spark, feed):
    archived = make_reading("Alpha", "2017-06-01 19:00", 1)
    unarchived = make_reading("Alpha", "2017-06-01 21:00", 2)
    live_readings = [
        archived,
        archived,
        unarchived,
        unarchived,
        make_reading("Alpha", None, 3),
    ]
    result_df = feed_audit.find_unarchived_readings(
        table(spark, "readings", live_readings), feed
    )
    assert collect_sorted_rows(result_df) == [unarchived, unarchived]
