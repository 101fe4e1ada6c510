"""Tests for column expressions: parsing, range checks, time handling and pooled statistics."""

import statistics
from datetime import timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skygauge.functions import clock, parsing, plausibility, sphere
from skygauge.functions.columns import round_to_two_decimals
from skygauge.functions.summaries import pooled_summary_aggregates, summary_aggregates
from tests.helpers import parse_ts, haversine_km


def evaluate(spark, expression, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_evaluates_to(spark, expression, schema, cases):
    assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases


def test_number_parsing_accepts_only_finite_decimals(spark):
    valid_cases = {
        "280.15": 280.15,
        " +71.5 ": 71.5,
        "2.85e2": 285.0,
        "5.": 5.0,
        "-.5E-1": -0.05,
    }
    # Synthetic corrupt cells, several of which a plain cast would accept.
    invalid_inputs = [
        "",
        " ",
        "NaN",
        "inf",
        "-Infinity",
        "53.6F",
        "1d",
        "1_000",
        "0x1p3",
        "1e999",
        "-1e999",
    ]
    invalid_inputs += [
        "\t5",
        "5\n",
        "5 ",
        "٣",
        "1 2",
        "28.4.5",
        "--",
        ".",
        "e5",
        "1e",
        "+-1",
        None,
    ]
    assert_evaluates_to(
        spark,
        parsing.parse_finite_number("t"),
        "t string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_timestamp_parsing_requires_exact_format_and_valid_datetime(spark):
    valid_cases = {
        "2016-02-29 23:59:59,1": parse_ts("2016-02-29 23:59:59"),
        "2017-03-12 02:30:00": parse_ts("2017-03-12 02:30"),
    }
    # Synthetic corrupt lines.
    invalid_inputs = [
        "2017-02-29 00:00:00,1",
        "2017-13-01 00:00:00",
        "2017-01-01 24:00:00",
        "2017-01-01",
        "",
    ]
    invalid_inputs += [
        "2017-1-1 00:00:00,1",
        " 2017-01-01 00:00:00",
        "2017-01-01T00:00:00,1",
    ]
    invalid_inputs += [
        "2017-01-01 00:00:00 ,1",
        "2017-01-01 00:00:00.5",
        "0000-01-01 00:00:00",
    ]
    assert_evaluates_to(
        spark,
        parsing.parse_line_timestamp("t"),
        "t string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_header_names_are_trimmed_before_replacing_underscores(spark):
    cases = {
        "datetime, New_Town ,_Edge,,Ωa": ["New Town", " Edge", "", "Ωa"],
        "datetime": [],
    }
    assert_evaluates_to(spark, parsing.parse_header_cities("t"), "t string", cases)


def test_field_count_includes_trailing_empty_fields(spark):
    assert_evaluates_to(
        spark, parsing.field_count("t"), "t string", {"": 1, "é,ü": 2, "a,,": 3}
    )


def test_bounds_are_inclusive_and_per_metric(spark):
    cases = {
        ("temperature", 220.0): True,
        ("temperature", 330.0): True,
        ("temperature", 219.9): False,
        ("temperature", float("nan")): False,
        ("humidity", 0.0): True,
        ("humidity", 280.0): False,
        ("pressure", 1100.0): True,
        ("wind", 5.0): False,
    }
    assert_evaluates_to(
        spark, plausibility.is_plausible(), "metric string, value double", cases
    )


def test_restoring_decimal_point_requires_digit_only_input(spark):
    cases = {
        ("temperature", " 284590 "): 284.59,
        ("pressure", "101325"): 1013.25,
        ("humidity", "855"): 855.0,
        ("temperature", "25"): 25.0,
        ("temperature", "+284590"): None,
        ("temperature", "2845.9"): None,
    }
    assert_evaluates_to(
        spark, plausibility.restore_decimal_point("t"), "metric string, t string", cases
    )


def test_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {1.005: Decimal("1.01"), -2.675: Decimal("-2.68"), 99999999.996: None}
    assert_evaluates_to(spark, round_to_two_decimals("v"), "v double", cases)


def test_local_time_handles_dst_and_fractional_hour_offsets(spark):
    expected_offsets = {
        (parse_ts("2017-03-12 09:59"), "America/Los_Angeles"): -480,
        (parse_ts("2017-03-12 10:00"), "America/Los_Angeles"): -420,
        (parse_ts("2017-11-05 08:00"), "America/Los_Angeles"): -420,
        (parse_ts("2017-11-05 09:00"), "America/Los_Angeles"): -480,
        (parse_ts("2017-03-12 02:30"), "Asia/Kolkata"): 330,
        (parse_ts("2017-01-15 16:00"), "America/St_Johns"): -210,
    }
    expected_times = {
        key: key[0] + timedelta(minutes=minutes)
        for key, minutes in expected_offsets.items()
    }
    schema = "ts timestamp_ntz, tz string"
    assert_evaluates_to(
        spark, clock.utc_offset_minutes("ts", "tz"), schema, expected_offsets
    )
    assert_evaluates_to(spark, clock.local_time("ts", "tz"), schema, expected_times)


def test_hour_start_truncates_in_any_session_time_zone_and_before_epoch(spark):
    cases = {
        parse_ts("2017-03-12 02:30"): parse_ts("2017-03-12 02:00"),
        parse_ts("1969-12-31 23:59:59.5"): parse_ts("1969-12-31 23:00"),
    }
    assert_evaluates_to(spark, clock.hour_start("ts"), "ts timestamp_ntz", cases)


def test_chord_to_km_matches_haversine_distance(spark):
    pairs = [
        (0.0, 179.9, 0.0, -179.9),
        (89.9, 0.0, 89.9, 180.0),
        (10.0, 180.0, 10.0, -180.0),
    ]
    vectors_df = spark.createDataFrame(
        pairs, "lat double, lon double, y double, x double"
    ).select(sphere.unit_vector().alias("a"), sphere.unit_vector("y", "x").alias("b"))
    distances_km = (
        vectors_df.select(sphere.chord_distance("a", "b").alias("c"))
        .select(sphere.chord_to_km("c"))
        .collect()
    )
    expected = [haversine_km(pair[:2], pair[2:]) for pair in pairs]
    assert [row[0] for row in distances_km] == pytest.approx(expected, abs=1e-9)


nearly_constant = st.sampled_from([1013.25, 1013.25, 1013.2500001])


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([st.floats(0, 1100), nearly_constant]).flatmap(
        lambda value_strategy: st.lists(
            st.tuples(st.integers(0, 4), value_strategy), min_size=1, max_size=40
        )
    )
)
def test_pooled_summaries_match_summary_of_all_values(spark, rows):
    partial_summaries_df = (
        spark.createDataFrame(rows, "part int, value double")
        .groupBy("part")
        .agg(*summary_aggregates())
    )
    values = [value for _, value in rows]
    stddev = statistics.stdev(values) if len(values) > 1 else None
    expected = (len(values), min(values), max(values), statistics.mean(values), stddev)
    assert tuple(
        partial_summaries_df.agg(*pooled_summary_aggregates()).first()
    ) == pytest.approx(expected, abs=1e-10)
