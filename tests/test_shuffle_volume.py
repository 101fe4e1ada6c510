"""Test shuffle volume per input row for jobs that read the largest tables."""

from datetime import timedelta

import pytest
from skygauge.operators.joins import anti_join
from skygauge.plans.catalog import named_queries, load_reference_sql
from tests.helpers import (
    assert_matches_sql,
    parse_ts,
    make_condition,
    make_feed_file,
    make_reading,
    settings,
    table,
    write_tables,
)
from tests.work import work_done

CITIES = [f"S{n}" for n in range(40)]
HOURS = [parse_ts("2017-01-30") + timedelta(hours=n) for n in range(120)]
ROW_COUNT = len(CITIES) * len(HOURS)


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    values = {
        ts: [280 + (7 * n + ts.hour * ts.day) % 50 / 10 for n in range(40)]
        for ts in HOURS
    }
    lines = [
        ",".join(map(str, [key, *row]))
        for key, row in {"datetime": CITIES, **values}.items()
    ]
    tables = {
        "stations": [(city, 48 + n * n / 9000, 11.0) for n, city in enumerate(CITIES)],
        "places": [(1, 48.0, 11.0, "Northland")],
        "readings": [
            make_reading(city, ts, v)
            for ts in HOURS
            for city, v in zip(CITIES, values[ts])
        ],
        "conditions": [
            make_condition(city, ts, "mist") for ts in HOURS for city in CITIES
        ],
        "feed_lines": make_feed_file(1, "temperature", lines),
    }
    return write_tables(tmp_path_factory.mktemp("network"), tables)


def measure_shuffle_per_row(spark, data_dir, query_name):
    query = named_queries()[query_name]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        if sql := load_reference_sql(query):
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        else:
            query(spark, data_dir).collect()
    return metrics["shuffled"] / ROW_COUNT


def test_ingestion_shuffles_lines_instead_of_cells(spark, network):
    assert measure_shuffle_per_row(spark, network, "ingest_readings") < 0.2


def test_level_shifts_are_fitted_on_daily_aggregates(spark, network):
    assert measure_shuffle_per_row(spark, network, "level_shifts") < 1.9


def test_homogenization_shuffles_each_reading_once(spark, network):
    assert measure_shuffle_per_row(spark, network, "homogenize_series") < 1.9


def test_temperature_sky_join_does_not_replicate_conditions(spark, network):
    assert measure_shuffle_per_row(spark, network, "stream_temperature_sky_join") < 5.5


def test_stream_deduplicates_and_writes_with_one_shuffle(spark, network):
    assert measure_shuffle_per_row(spark, network, "stream_drop_resends") < 1.5


def test_deduplication_shuffles_once_when_days_exceed_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("skygauge.sinks.table.ROWS_PER_TASK", 400)
    keys = [(city, ts) for ts in HOURS for city in CITIES[:20]]
    duplicates = [
        (city, ts, "humidity", zero, ts) for city, ts in keys for zero in (0.0, -0.0)
    ]
    assert (
        measure_shuffle_per_row(
            spark,
            write_tables(tmp_path, {"readings": duplicates}),
            "stream_drop_resends",
        )
        < 1.5
    )


def test_archived_timestamps_are_aggregated_before_anti_join(spark, network):
    assert measure_shuffle_per_row(spark, network, "subtract_archived_readings") < 0.5


@pytest.mark.usefixtures("either_scale")
def test_anti_join_matches_aggregated_timestamps_exactly(spark):
    archived = [make_reading("A", ts, 1) for ts in HOURS[::2]]
    unmatched = [make_reading("A", ts, 1) for ts in HOURS[1::2]] + [
        make_reading("B", HOURS[0], 1)
    ] * 2
    unmatched += [make_reading("A", ts + timedelta(microseconds=1), 1) for ts in HOURS]
    live_df = table(spark, "readings", archived + unmatched)
    archived_df = table(spark, "readings", archived)
    result_df = anti_join(live_df, archived_df, ["city", "metric"], time="ts_utc")
    assert sorted(map(tuple, result_df.collect())) == sorted(unmatched)


def test_sparse_series_shuffles_few_rows_beyond_its_readings(spark, tmp_path):
    days = [parse_ts("2017-01-01") + timedelta(days=n) for n in range(600)]
    stations = [(city, 48 + n / 100, 11.0) for n, city in enumerate(CITIES[:8])]
    readings = [
        make_reading(city, ts, 280 + ts.day / 10)
        for ts in days
        for city, *_ in stations
    ]
    data_dir = write_tables(tmp_path, {"stations": stations, "readings": readings})
    assert (
        len(readings) == ROW_COUNT
        and measure_shuffle_per_row(spark, data_dir, "homogenize_series") < 1.5
    )
