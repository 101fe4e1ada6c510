"""End-to-end CLI tests, from real CSV input files to JSON report output."""

import json
from pathlib import Path

import pytest

from skygauge.cli import main
from skygauge.functions.clock import HOUR
from skygauge.jobs import documents
from skygauge.sinks.publish import publish
from skygauge.sinks.reports import REPORTS
from skygauge.sinks.table import StoredTable
from skygauge.streaming.catalog import LIVE_TABLES
from tests.helpers import (
    Stopped,
    parse_ts,
    box,
    collect_sorted_rows,
    run_sql,
    crash_before_commit,
    write_lines,
    write_tables,
)

HEADER = "datetime,Alpha,Beta_Town,Unlisted"
TEMPERATURES = [
    HEADER,
    "2016-01-10 12:00:00,270,270,1",
    "2016-07-10 12:00:00,290,280,1",
    "2017-01-10 12:00:00,271,270,1",
    "2017-06-01 11:00:00,280,290,300",
    HEADER,
    "2017-06-01 12:00:00,282,,301",
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Return CLI input arguments for CSV files covering two stations in one country."""
    root = tmp_path_factory.mktemp("inputs")
    spring_hours = [parse_ts("2017-03-01") + n * HOUR for n in range(92 * 24)]
    description_lines = [
        f"{ts},sky is clear,{'sky is clear' if ts.hour < 14 else 'fog'},"
        for ts in spring_hours
    ]
    write_lines(root / "feed/weather_description.csv", [HEADER, *description_lines])
    write_lines(root / "feed/temperature.csv", TEMPERATURES)
    write_lines(root / "feed/pressure.csv", [HEADER, "2017-06-01 12:00:00,101325,,"])
    write_lines(
        root / "feed/humidity.csv", ["datetime,Alpha", "2017-06-01 12:00:00,50"]
    )
    station_lines = ["City,Latitude,Longitude", "Alpha,45,10", "Beta Town,46,11"]
    geo_tables = {
        "places": [(1, 45.0, 9.0, "Élan")],
        "zones": [(1, "Europe/Rome", [box(0, 40, 20, 50)])],
    }
    return [
        *("--input", write_tables(root, geo_tables)),
        *("--feed-lines", str(root / "feed")),
        *("--stations", write_lines(root / "stations.csv", station_lines)),
    ]


@pytest.fixture(scope="module")
def reports(inputs, tmp_path_factory):
    """Write the three reports with run ID 7 and return the output directory."""
    output_dir = tmp_path_factory.mktemp("reports")
    for command in ("clear-spring", "monthly-stats", "swing"):
        assert (
            main([command, *inputs, "--output", str(output_dir), "--run-id", "7"]) == 0
        )
    return output_dir


def read_single_json_file(directory):
    [file] = [
        file for file in Path(directory).glob("part-*.json") if file.stat().st_size
    ]
    return [json.loads(line) for line in file.read_text("utf-8").splitlines()]


def test_clear_spring_writes_cities_by_year(reports):
    assert read_single_json_file(reports / "clear_spring/7") == [
        {"year": "2017", "cities": ["Alpha"]}
    ]


def test_existing_run_is_not_overwritten(inputs, reports):
    with pytest.raises(Exception, match="already exists"):
        main(["clear-spring", *inputs, "--output", str(reports), "--run-id", "7"])


@pytest.mark.parametrize(
    ("min_hours", "cities"), [("14", {"Alpha", "Beta Town"}), ("15", {"Alpha"})]
)
def test_hours_rule_applies_min_hours_threshold(inputs, tmp_path, min_hours, cities):
    rule_args = ["--rule", "hours", "--min-hours", min_hours]
    main(["clear-spring", *inputs, "--output", str(tmp_path), *rule_args])
    [run_dir] = (tmp_path / "clear_spring_by_hours").iterdir()
    assert {row["city"] for row in read_single_json_file(run_dir)} == cities


def test_monthly_stats_are_partitioned_by_metric_and_sorted(reports):
    temperature_rows = read_single_json_file(
        reports / "monthly_stats/7/metric=temperature"
    )
    months = ("2016-01", "2016-07", "2017-01", "2017-06")
    assert [row["ID"] for row in temperature_rows] == [
        f"Élan {month}" for month in months
    ]
    expected_stats = {"avg": 284, "max": 290, "min": 280, "std": 28**0.5}
    assert temperature_rows[-1]["value"] == pytest.approx(expected_stats)
    [pressure_row] = read_single_json_file(reports / "monthly_stats/7/metric=pressure")
    assert pressure_row["value"] == {
        "avg": 101325,
        "max": 101325,
        "min": 101325,
        "std": None,
    }


def test_rounded_stats_use_flat_schema_and_report_missing_columns(
    inputs, tmp_path, caplog
):
    main(
        [
            "monthly-stats",
            *inputs,
            "--output",
            str(tmp_path),
            "--run-id",
            "1",
            "--rounded",
        ]
    )
    june_row = read_single_json_file(
        tmp_path / "monthly_stats_rounded/1/metric=temperature"
    )[-1]
    expected_stats = {"my_min": 280, "my_max": 290, "my_avg": 284, "my_std": 5.29}
    assert june_row == {
        "country": "Élan",
        "year": "2017",
        "month": "06",
        **expected_stats,
    }
    excluded_stations = read_single_json_file(
        tmp_path / "monthly_stats_rounded_left_out/1"
    )
    assert excluded_stations == [{"city": "Beta Town", "lacks": "humidity column"}]
    assert "Beta Town" in caplog.text


@pytest.mark.parametrize("command", [["monthly-stats"], ["audit", "columns"]])
def test_strict_mode_fails_before_writing_results(inputs, tmp_path, command):
    assert main([*command, *inputs, "--output", str(tmp_path / "out"), "--strict"]) == 1
    assert {path.name for path in tmp_path.glob("out/*")} <= {"monthly_stats_left_out"}


def test_seasonal_range_ranking_is_partitioned_by_country_and_sorted_by_rank(reports):
    [partition_dir] = (reports / "swing_chart/7").glob("country=*")
    assert read_single_json_file(partition_dir) == [
        {"ID": "Élan ; Beta Town", "value": {"_1": 20, "_2": 1}},
        {"ID": "Élan ; Alpha", "value": {"_1": 10, "_2": 0}},
    ]


@pytest.mark.parametrize("extent", [[], ["--leaders-only"]])
def test_swing_command_prints_top_k_cities_for_given_years(
    inputs, tmp_path, capsys, extent
):
    ranking_args = ["--year", "2016", "--previous-year", "2017", *extent]
    main(["swing", *inputs, "--output", str(tmp_path), "-k", "1", *ranking_args])
    stdout = capsys.readouterr().out
    assert "Alpha" in stdout
    assert "Beta Town" not in stdout


def test_nested_document_export_is_idempotent(spark, reports, tmp_path):
    report_args = [
        f"--{name}={reports / name.replace('-', '_') / '7'}"
        for name in ("clear-spring", "monthly-stats", "swing-chart")
    ]
    for _ in range(2):
        main(["export-documents", *report_args, "--output", str(tmp_path)])
    ids = collect_sorted_rows(
        documents.read_documents(spark, str(tmp_path)), "collection", "doc_id"
    )
    assert len(ids) == len(set(ids)) == 9
    assert ("query2", "humidity:Élan 2017-06") in ids
    document_counts = [
        spark.read.json(str(tmp_path / name)).count() for name in documents.COLLECTIONS
    ]
    assert document_counts == [1, 6, 2]
    ranking_dir = tmp_path / "query3"
    top_id = "Élan ; Beta Town"
    assert read_single_json_file(ranking_dir)[0] == {
        "_id": top_id,
        "ID": top_id,
        "value": {"_1": 20, "_2": 1},
    }


def test_run_resumed_after_crash_in_each_stage_matches_uninterrupted_run(
    spark, inputs, tmp_path
):
    def run_pipeline(run_id):
        main(["run-all", *inputs, "--output", str(tmp_path), "--run-id", run_id])
        return documents.read_documents(spark, str(tmp_path / run_id / "documents"))

    stages = ["readings", "conditions", "stations", *REPORTS, "documents"]
    for stage in stages:
        with crash_before_commit(rf"/{stage}-\w+/_published"), pytest.raises(Stopped):
            run_pipeline("broken")
    resumed_df = run_pipeline("broken")
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        run_pipeline("unbroken")
    )
    assert collect_sorted_rows(
        resumed_df.filter("doc_id LIKE 'pressure%'"), "max_value"
    ) == [(1013.25,)]
    assert {path.name for path in (tmp_path / "broken").iterdir()} == {
        *stages,
        "_attempts",
    }
    assert spark.read.json(str(tmp_path / "broken/documents/query2")).count() == 6
    assert spark.read.parquet(str(tmp_path / "broken/stations")).count() == 2


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    notes_path = write_lines(tmp_path / "query1/notes.txt", ["mine"])
    with pytest.raises(FileExistsError):
        publish(spark, str(tmp_path / "query1"), spark.range(1).write.json)
    assert Path(notes_path).exists()


def test_manifest_allows_arbitrary_input_file_names(inputs, tmp_path):
    feed_args = [
        "--feed-lines",
        write_lines(tmp_path / "in/temps_2017.txt", TEMPERATURES),
    ]
    manifest_path = write_lines(
        tmp_path / "manifest.csv", ["file,metric", "temps_2017.txt,temperature"]
    )
    output_args = ["--output", str(tmp_path), "--run-id", "1"]
    main(
        [
            "monthly-stats",
            *inputs,
            *feed_args,
            "--manifest",
            manifest_path,
            *output_args,
        ]
    )
    assert (
        len(read_single_json_file(tmp_path / "monthly_stats/1/metric=temperature")) == 4
    )


@pytest.mark.parametrize(
    ("command", "stored"),
    [
        (["ingest"], "conditions"),
        (["merge-deliveries"], "merged_readings"),
        (["upsert-readings"], "current_readings"),
        (["upsert-stations"], "stations"),
        (["refresh-stats", "--edition", "1"], "monthly_stats"),
        (["validate"], "accepted_readings"),
        (["quality-control"], "good_readings"),
        (["resolve-names"], "city_aliases"),
        (["hourly-table"], "hourly_weather"),
    ],
)
def test_load_commands_create_target_tables(spark, inputs, tmp_path, command, stored):
    assert main([*command, *inputs, "--output", str(tmp_path)]) == 0
    assert StoredTable(spark, str(tmp_path / stored)).exists()


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_every_stream_can_be_started(inputs, tmp_path, name):
    assert main(["stream", name, *inputs, "--output", str(tmp_path)]) == 0
    assert list(tmp_path.glob("*/_progress/commits/0"))


def test_runs_ad_hoc_sql_and_named_queries(inputs, sample_dir, tmp_path, capsys):
    main(["sql", "SELECT upper(city) FROM stations WHERE lat > 45", *inputs])
    assert "BETA TOWN" in capsys.readouterr().out
    output_dir = str(tmp_path / "top")
    main(
        [
            "query",
            "top_readings",
            "--input",
            sample_dir,
            "--output",
            output_dir,
            "--format",
            "json",
        ]
    )
    assert len(read_single_json_file(output_dir)) == 60


def test_exported_wide_files_can_be_ingested_and_compacted(
    spark, awkward_dir, tmp_path, capsys
):
    export_dir = str(tmp_path / "files")
    output_dir = str(tmp_path / "loaded")
    main(["export-csv", "--input", awkward_dir, "--output", export_dir])
    main(["ingest", "--feed-lines", export_dir, "--output", output_dir])
    main(["table", f"{output_dir}/readings", "--compact"])
    data_dirs = capsys.readouterr().out.split()
    hourly_keys_sql = (
        "SELECT DISTINCT city, metric, date_trunc('hour', ts_utc) FROM plausible"
    )
    expected = run_sql(
        f"{hourly_keys_sql} SEMI JOIN stations USING (city)", awkward_dir
    )
    assert spark.read.parquet(*data_dirs).count() == len(expected)
