"""Helpers for building small test tables and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skygauge.filesystem import FileSystem
from skygauge.operators.joins import BROADCAST_LIMIT_SETTING
from skygauge.plans.catalog import with_shared_ctes
from skygauge.sources.tables import SCHEMAS

parse_ts = datetime.fromisoformat

# Force large-table code paths by disabling broadcasts and shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(path_pattern):
    """Simulate a crash after a job writes its data but before it commits to a matching path."""
    original_create_json = FileSystem.create_json

    def create_json_or_crash(fs, path, content):
        if re.search(path_pattern, path):
            raise Stopped(path)
        original_create_json(fs, path, content)

    return mock.patch.object(FileSystem, "create_json", create_json_or_crash)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(spark, name, rows):
    """Create a DataFrame from tuples, using the schema of the named input table."""
    return spark.createDataFrame(
        _to_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_tables(data_dir, tables):
    """Write all input tables as Parquet; omitted ones are empty. Needs an active Spark session."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_reading(city, ts, value, metric="temperature", received=None):
    """Build a ``readings`` row; ``received`` defaults to the event time."""
    ts = parse_ts(ts) if isinstance(ts, str) else ts
    received = parse_ts(received) if isinstance(received, str) else received
    value = None if value is None else float(value)
    return city, ts, metric, value, received or ts or parse_ts("2017-01-01")


def make_condition(city, ts, description, received=None):
    """Build a ``conditions`` row."""
    city, ts, _, _, received = make_reading(city, ts, None, received=received)
    return city, ts, description, received


def make_feed_file(file_id, metric, lines, delivered="2017-12-01", network="north"):
    """Build the ``feed_lines`` rows for one file."""
    return [
        (file_id, n, network, metric, parse_ts(delivered), line)
        for n, line in enumerate(lines)
    ]


def write_lines(path, lines):
    """Write a text file, and return its path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def box(west, south, east, north):
    """Build a closed rectangular polygon ring for the ``zones`` table."""
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return [(float(lon), float(lat)) for lon, lat in corners]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def haversine_km(a, b):
    """Return the great-circle distance in km between two (lat, lon) pairs."""
    dlat = math.radians(b[0] - a[0])
    dlon = math.radians(b[1] - a[1])
    lon_term = (
        math.cos(math.radians(a[0]))
        * math.cos(math.radians(b[0]))
        * math.sin(dlon / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin(dlat / 2) ** 2 + lon_term)))


def open_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_sql(statement, data_dir):
    """Run a statement in DuckDB with the shared CTEs and return a pandas DataFrame."""
    with open_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(statement)).df()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the query's columns, types and rows, within float tolerance."""
    with open_duckdb(data_dir) as connection:
        expected = _sort_rows(connection, connection.sql(sql).to_arrow_table())
        actual = _sort_rows(connection, df.toArrow())
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), _describe_first_difference(
                name, actual_col, expected_col
            )
    return actual.num_rows


def _sort_rows(connection, arrow_table):
    exact_keys = [
        f'"{f.name}"' for f in arrow_table.schema if not pa.types.is_floating(f.type)
    ]
    float_keys = [
        f'round("{f.name}", 6)'
        for f in arrow_table.schema
        if pa.types.is_floating(f.type)
    ]
    return (
        connection.from_arrow(arrow_table)
        .order(", ".join(exact_keys + float_keys))
        .to_arrow_table()
    )


def _describe_first_difference(name, actual_col, expected_col):
    pairs = enumerate(zip(actual_col.to_pylist(), expected_col.to_pylist()))
    return next(f"{name}[{n}]: {a!r} is not {b!r}" for n, (a, b) in pairs if a != b)
