"""Test station parsing and location lookups."""

import pytest

from skygauge.findings import DataQualityError
from skygauge.sources.inputs import InputTables
from skygauge.weather import stations
from tests.helpers import collect_sorted_rows, table


def make_station_lines(spark, *files):
    rows = [
        (f, n, line)
        for f, lines in enumerate(files)
        for n, line in enumerate(lines, start=3)
    ]
    return table(spark, "station_lines", rows)


def test_latest_valid_record_per_station_is_marked_current(spark):
    # The malformed lines are synthetic test data.
    first_file = [
        "Skipped,1,1",
        " A , 1 , 2 ,note",
        "a,90,-180",
        " ,1,1",
        "City,Latitude,Longitude",
    ]
    second_file = ["-", "A,3,4", "A,90.1,4", "A,5"]
    assert collect_sorted_rows(
        stations.scan_stations(make_station_lines(spark, first_file, second_file))
    ) == [
        (0, 4, "A", 1, 2, "superseded"),
        (0, 5, "a", 90, -180, "current"),
        (0, 6, None, None, None, "bad_name"),
        (0, 7, None, None, None, "bad_coordinate"),
        (1, 4, "A", 3, 4, "current"),
        (1, 5, None, None, None, "bad_coordinate"),
        (1, 6, None, None, None, "bad_coordinate"),
    ]


def test_strict_scan_raises_on_malformed_line(spark):
    with pytest.raises(DataQualityError, match="bad_coordinate"):
        stations.scan_stations(
            make_station_lines(spark, ["-", "A,north,4"]), strict=True
        )


def test_stations_with_country_and_time_zone_need_no_lookup_tables(spark, tmp_path):
    rows = [("A", 1.0, 2.0, "Land", "Asia/Tokyo")]
    schema = "city string, lat double, lon double, country string, tz string"
    spark.createDataFrame(rows, schema).write.parquet(
        str(tmp_path / "stations.parquet")
    )
    inputs = InputTables(spark, str(tmp_path))
    assert (
        collect_sorted_rows(inputs.enriched_stations)
        == collect_sorted_rows(inputs.stations_with_country)
        == rows
    )


def test_nearest_stations_breaks_distance_ties_by_name(spark):
    colocated_df = table(spark, "stations", [(name, 5.0, 5.0) for name in "ABCDE"])
    result_df = stations.nearest_stations(colocated_df, k=2).filter(
        "city IN ('B', 'E')"
    )
    assert collect_sorted_rows(result_df) == [
        ("B", 1, "A", 0),
        ("B", 2, "C", 0),
        ("E", 1, "A", 0),
        ("E", 2, "B", 0),
    ]
