"""Tests for streaming jobs with incremental input, mid-batch failures and restarts."""

import pytest

from skygauge.operators.joins import broadcast_limit
from skygauge.sinks.table import StoredTable
from skygauge.sources.tables import stream_table
from skygauge.streaming import deliveries, mobile, reports, telemetry
from skygauge.weather.clear_sky import CLEAR_LABEL
from tests.helpers import (
    Stopped,
    parse_ts,
    make_condition,
    make_feed_file,
    make_reading,
    collect_sorted_rows,
    crash_before_commit,
    table,
    write_lines,
)
from tests.work import work_done


class StreamDirectories:
    """Per-table input directories and an output directory for a streaming test."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.output = str(root / "output")

    def deliver(self, table_name, *rows):
        single_partition_df = table(self.spark, table_name, rows).coalesce(1)
        single_partition_df.write.mode("append").parquet(str(self.root / table_name))

    def stream(self, table_name):
        return stream_table(self.spark, table_name, str(self.root / table_name))

    def read(self, table_name):
        return StoredTable(self.spark, f"{self.output}/{table_name}").read()


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamDirectories(spark, tmp_path)


@pytest.fixture
def stations(spark):
    rows = [(city, "Land", "UTC") for city in "ABC"]
    return spark.createDataFrame(rows, "city string, country string, tz string")


def interrupt_and_restart(make_job, stop_at):
    """Crash a job before it commits to table ``stop_at``, restart it and return the sorted rows."""
    with crash_before_commit(f"/{stop_at}/"), pytest.raises(
        Exception, match=Stopped.__name__
    ):
        make_job().catch_up()
    return collect_sorted_rows(make_job().catch_up())


def test_csv_files_are_ingested_exactly_once(spark, inbox, tmp_path):
    csv_dir = tmp_path / "csv"

    def make_job():
        return deliveries.watch_csv_folder(spark, str(csv_dir), inbox.output, 1)

    # The corrupt value and malformed line are synthetic.
    write_lines(
        csv_dir / "temperature_1.csv",
        ["datetime,A,B", "2017-06-01 00:00:00,280,284590"],
    )
    assert collect_sorted_rows(make_job().catch_up(), "city", "value") == [("A", 280)]
    write_lines(
        csv_dir / "temperature_2.csv", ["datetime,C,A", "2017-06-01 00:00:00,,290", "?"]
    )
    write_lines(
        csv_dir / "south/humidity.csv", ["datetime,C", "2017-07-01 00:00:00,40"]
    )
    interrupt_and_restart(make_job, "delivered_readings")
    assert collect_sorted_rows(
        deliveries.summarize_monthly_volumes(make_job().read())
    ) == [
        ("A", "temperature", 2017, 6, 2, 2, 285),
        ("C", "humidity", 2017, 7, 1, 1, 40),
    ]
    assert collect_sorted_rows(inbox.read("delivered_readings_quarantine"), "text") == [
        ("284590",),
        ("?",),
    ]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_feed_lines_can_arrive_out_of_order_across_batches(
    spark, inbox, files_per_batch
):
    def make_job():
        path = str(inbox.root / "feed_lines")
        return deliveries.watch_feed_lines(spark, path, inbox.output, files_per_batch)

    csv_lines = [
        "datetime,A",
        "2017-06-01 00:00:00,280",
        "datetime,Other",
        "2017-06-01 01:00:00,281",
    ]
    temperature_lines = make_feed_file(1, "temperature", csv_lines)
    header, data_line = make_feed_file(
        2, "humidity", ["datetime,B", "2017-06-01 00:00:00,50"]
    )
    inbox.deliver("feed_lines", *temperature_lines[2:], data_line)
    inbox.deliver("feed_lines", *temperature_lines[:2])
    assert collect_sorted_rows(make_job().catch_up(), "city", "value") == [
        ("A", 280),
        ("A", 281),
    ]
    assert collect_sorted_rows(inbox.read("headless_lines")) == [data_line]
    inbox.deliver("feed_lines", header)
    stored_rows = interrupt_and_restart(make_job, "headless_lines")
    assert [row[3] for row in stored_rows] == [280, 281, 50]
    assert inbox.read("headless_lines").isEmpty()


@pytest.mark.usefixtures("either_scale")
def test_monthly_stats_include_late_rows(inbox, stations):
    def make_job():
        return reports.monthly_stats(inbox.stream("readings"), stations, inbox.output)

    inbox.deliver(
        "readings",
        make_reading("A", "2016-01-01", 280),
        make_reading("A", "2016-06-01", 300),
    )
    make_job().catch_up()
    late_values = [("B", 282), ("B", 290), ("Unlisted", 250)]
    inbox.deliver(
        "readings",
        *[make_reading(city, "2016-01-02", value) for city, value in late_values],
    )
    assert interrupt_and_restart(make_job, "live_monthly_stats") == [
        ("temperature", "Land", 2016, 1, 3, 280, 290, 284, pytest.approx(28**0.5)),
        ("temperature", "Land", 2016, 6, 1, 300, 300, 300, None),
    ]


def test_late_non_clear_condition_retracts_clear_day(inbox):
    def make_job():
        return reports.clear_spring_standings(
            inbox.stream("conditions"), inbox.output, min_days=1
        )

    days = ["2017-03-01", "2017-03-02", "2017-04-01", "2017-05-01", "2017-06-01"]
    inbox.deliver(
        "conditions",
        *[make_condition(c, day, CLEAR_LABEL) for c in "AB" for day in days],
    )
    assert collect_sorted_rows(make_job().catch_up())[0] == ("A", 2017, 2, 1, 1, True)
    inbox.deliver("conditions", make_condition("A", "2017-04-01 05:00", None))
    assert interrupt_and_restart(make_job, "spring_standings") == [
        ("A", 2017, 2, 0, 1, False),
        ("B", 2017, 2, 1, 1, True),
    ]


def test_ranking_updates_when_top_seasonal_range_decreases(inbox, stations):
    def make_job():
        return reports.swing_leaders(
            inbox.stream("readings"), stations, inbox.output, k=2
        )

    winter = [make_reading(city, "2017-01-15 13:00", 270) for city in "ABC"]
    summer = [
        make_reading(c, "2017-07-15 13:00", v) for c, v in zip("ABC", (300, 295, 290))
    ]
    inbox.deliver("readings", *winter, *summer)
    assert collect_sorted_rows(make_job().catch_up(), "rank", "city") == [
        (1, "A"),
        (2, "B"),
    ]
    inbox.deliver("readings", make_reading("A", "2017-07-16 13:00", 270))
    assert interrupt_and_restart(make_job, "swing_leaders") == [
        ("Land", 2017, 1, "B", 25),
        ("Land", 2017, 2, "C", 20),
    ]


def test_resent_readings_are_deduplicated_after_restart(inbox):
    def make_job():
        return telemetry.distinct_measurements(inbox.stream("readings"), inbox.output)

    inbox.deliver("readings", *2 * [make_reading("A", "2016-01-01", 280)])
    make_job().catch_up()
    resent_readings = [
        make_reading("A", "2016-01-01", value, received="2017-06-01")
        for value in (280, 281)
    ]
    inbox.deliver("readings", *resent_readings)
    assert [row[3] for row in interrupt_and_restart(make_job, "measurements")] == [
        280,
        281,
    ]


def test_latest_reading_is_not_overwritten_by_older_event(inbox):
    def make_job():
        return telemetry.latest_readings(inbox.stream("readings"), inbox.output)

    inbox.deliver(
        "readings",
        make_reading("A", "2017-02-01", 280),
        make_reading("B", "2017-02-01", 280),
    )
    make_job().catch_up()
    older_reading = make_reading("A", "2017-01-01", 290, received="2017-03-01")
    inbox.deliver(
        "readings",
        older_reading,
        make_reading("B", "2017-02-01", 275, received="2017-03-01"),
    )
    assert [row[3] for row in interrupt_and_restart(make_job, "latest_readings")] == [
        280,
        275,
    ]


def test_lateness_depends_on_receipt_time_not_processing_order(inbox):
    def make_job():
        return telemetry.daily_summaries(inbox.stream("readings"), inbox.output)

    day = parse_ts("2017-01-01").date()
    inbox.deliver(
        "readings",
        make_reading("A", "2017-01-01 10:00", 300, received="2017-01-02 06:00"),
    )
    assert collect_sorted_rows(make_job().catch_up()) == [
        ("A", "temperature", day, 0, 1, None, None, None)
    ]
    inbox.deliver(
        "readings",
        make_reading("A", "2017-01-01 11:00", 280, received="2017-01-02 05:59:59"),
        make_reading("A", "2017-01-01 12:00", 284, received="2016-12-01"),
        make_reading("A", "2017-01-01 13:00", 301, received="2017-05-01"),
    )
    assert interrupt_and_restart(make_job, "daily_summaries") == [
        ("A", "temperature", day, 2, 2, 280, 284, 282)
    ]
    assert collect_sorted_rows(inbox.read("late_readings"), "value") == [(300,), (301,)]


def test_late_reading_merges_frost_spells_across_month_boundary(inbox):
    def make_job():
        return telemetry.frost_spells(inbox.stream("readings"), inbox.output)

    timestamps = ["2016-12-01", "2017-01-31 21:00", "2017-02-01 03:00"]
    inbox.deliver("readings", *[make_reading("A", ts, 270) for ts in timestamps])
    assert make_job().catch_up().count() == 3
    inbox.deliver("readings", make_reading("A", "2017-02-01 01:00", 273.15))
    assert make_job().catch_up().count() == 3
    inbox.deliver("readings", make_reading("A", "2017-02-01", 260))
    assert interrupt_and_restart(make_job, "frost_spells") == [
        ("A", parse_ts(timestamps[0]), parse_ts(timestamps[0]), 1, 270),
        ("A", parse_ts(timestamps[1]), parse_ts(timestamps[2]), 3, 260),
    ]


def test_late_frost_reading_rewrites_only_affected_partition(inbox):
    def make_job():
        return telemetry.frost_spells(inbox.stream("readings"), inbox.output)

    days = ["2016-01-01", "2016-01-02", "2016-01-03", "2017-12-01"]
    inbox.deliver(
        "readings", *[make_reading(city, day, 270) for city in "AB" for day in days]
    )
    make_job().catch_up()
    paths_before = set(make_job().table.folders())
    inbox.deliver("readings", make_reading("A", "2016-01-02 03:00", 260))
    assert collect_sorted_rows(make_job().catch_up(), "readings") == [(1,)] * 7 + [(2,)]
    assert list(
        set(make_job().table.folders()) - paths_before
    ) == make_job().table.folders([(2016, 1, 2)])


@pytest.mark.parametrize("stop_at", ["temperature_sky", "temperature_sky_halves"])
def test_join_buffers_unmatched_rows_across_restarts(inbox, stop_at):
    def make_job():
        streams = inbox.stream("readings"), inbox.stream("conditions")
        return telemetry.temperature_sky_pairs(*streams, inbox.output)

    ts = "2017-01-10 12:00"
    out_of_window_rows = [
        make_reading("C", ts, 282, received=day) for day in ("2017-01-08", "2017-01-13")
    ]
    inbox.deliver("readings", make_reading("A", ts, 280), *out_of_window_rows)
    inbox.deliver(
        "conditions", make_condition("B", ts, "fog"), make_condition("A", ts, "haze")
    )
    assert collect_sorted_rows(make_job().catch_up(), "city", "description") == [
        ("A", "haze")
    ]
    inbox.deliver("readings", make_reading("B", ts, 281), make_reading("A", ts, 280))
    inbox.deliver(
        "conditions",
        make_condition("A", ts, "mist", received="2017-01-11 12:00"),
        make_condition("A", ts, "rain", received="2017-01-11 12:00:01"),
        make_condition("C", ts, "snow"),
    )
    assert interrupt_and_restart(make_job, stop_at) == [
        ("A", parse_ts(ts), 280, "haze"),
        ("A", parse_ts(ts), 280, "mist"),
        ("B", parse_ts(ts), 281, "fog"),
    ]


def run_temperature_sky_join(inbox):
    streams = inbox.stream("readings"), inbox.stream("conditions")
    return telemetry.temperature_sky_pairs(*streams, inbox.output).catch_up()


@pytest.mark.usefixtures("either_scale")
def test_batch_stats_are_computed_once_for_write_and_join(spark, inbox):
    cities = [f"S{n}" for n in range(500)]
    inbox.deliver(
        "readings", *[make_reading(city, "2017-01-10", 280) for city in cities]
    )
    inbox.deliver(
        "conditions", *[make_condition(city, "2017-01-10", "fog") for city in cities]
    )
    with work_done(spark) as metrics:
        joined_df = run_temperature_sky_join(inbox)
    # Input, join state and new matches are each read twice. A small batch also broadcasts its keys.
    input_scans = 3 if broadcast_limit(spark) else 2
    assert (
        joined_df.count() == 500
        and metrics["read"] <= input_scans * 1000 + 2 * 1000 + 2 * 500
    )


@pytest.mark.usefixtures("either_scale")
def test_join_ignores_invalid_rows_and_duplicate_batches(inbox):
    ts = "2017-01-10 12:00"
    join_keys = 2 * [("A", ts), ("", ts), (None, ts), ("A", None)]
    inbox.deliver(
        "readings",
        *[make_reading(*key, value) for key in join_keys for value in (None, "nan")],
    )
    inbox.deliver(
        "conditions",
        *[make_condition(*key, text) for key in join_keys for text in (None, "")],
    )
    assert run_temperature_sky_join(inbox).isEmpty()
    inbox.deliver("readings", *[make_reading(*key, 280) for key in join_keys])
    assert run_temperature_sky_join(inbox).isEmpty()
    for text in ("fog", "fog", None):
        inbox.deliver("conditions", *[make_condition(*key, text) for key in join_keys])
        assert collect_sorted_rows(run_temperature_sky_join(inbox)) == [
            (city, parse_ts(ts), 280, "fog") for city in ("", "A")
        ]


@pytest.mark.parametrize("stop_at", ["country_days", "counted_reports"])
def test_mobile_reports_are_counted_exactly_once(spark, inbox, stop_at):
    def make_job():
        places_df = table(spark, "places", [(1, 0.0, 0.0, "Land")])
        return mobile.country_days(
            inbox.stream("mobile_reports"), places_df, inbox.output
        )

    first, second = (
        (n, 7, parse_ts("2017-01-01"), 1.0, 1.0, 280.0 + n) for n in (0, 4)
    )
    inbox.deliver("mobile_reports", first, first)
    make_job().catch_up()
    inbox.deliver(
        "mobile_reports",
        first,
        second,
        (9, 7, parse_ts("2017-01-01"), 91.0, 1.0, 300.0),
    )
    assert interrupt_and_restart(make_job, stop_at) == [
        ("Land", parse_ts("2017-01-01").date(), 2, 282)
    ]


def test_running_stream_processes_new_files(inbox):
    inbox.deliver("readings", make_reading("A", "2017-01-01", 280))
    job = telemetry.latest_readings(inbox.stream("readings"), inbox.output)
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        inbox.deliver("readings", make_reading("A", "2017-01-02", 281))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read(), "value") == [(281,)]


def test_empty_source_directory_produces_empty_table(inbox):
    (inbox.root / "readings").mkdir()
    assert (
        telemetry.frost_spells(inbox.stream("readings"), inbox.output)
        .catch_up()
        .isEmpty()
    )
