"""Unpivot wide CSV deliveries, with one column per city, into one row per cell."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygauge.functions import parsing
from skygauge.functions.columns import evaluate_once
from skygauge.functions.plausibility import (
    ALL_METRICS,
    DESCRIPTION,
    NUMERIC_METRICS,
    is_plausible,
    restore_decimal_point,
)
from skygauge.operators.joins import LookupTable
from skygauge.sources.tables import repartition_feed_lines

# Grades for numeric cells: blank, unparseable, in range, in range after repair, out of range.
QUALITY_GRADES = ("empty", "junk", "valid", "repaired", "rejected")

_PROVENANCE_COLUMNS = (
    "file_id",
    "line_no",
    "network",
    "metric",
    "delivered_at",
    "ts_utc",
)
_MAX_SPLITS_COUNTED = 32


def parse_file_headers(feed_lines: DataFrame) -> DataFrame:
    """Parse each file's first header: ``network``, ``metric``, ``delivered_at`` and ``cities``."""
    header_fields = F.struct("network", "metric", "delivered_at", "line")
    return (
        feed_lines.filter(parsing.is_header("line"))
        .groupBy("file_id")
        .agg(F.min_by(header_fields, "line_no").alias("header"))
        .select("file_id", "header.*")
        .withColumn("cities", parsing.parse_header_cities("line"))
        .drop("line")
    )


def header_columns(headers: DataFrame) -> DataFrame:
    """Explode headers into one row per column, with its ``city`` and 1-based ``position``."""
    exploded = headers.select("*", F.posexplode("cities").alias("position", "city"))
    return exploded.drop("cities").withColumn("position", F.col("position") + 1)


def filter_lines_by_metric(
    feed_lines: DataFrame, metrics: Sequence[str], *, mixed_labels: bool = True
) -> DataFrame:
    """Prune lines with a pushdown predicate that keeps every line of the files for ``metrics``.

    The header row determines a file's metric, but its other rows may be labelled differently. A
    preliminary scan, which skips the ``line`` column, finds co-occurring labels and counts the
    non-empty splits. Setting ``mixed_labels=False`` skips that scan.
    """
    if not mixed_labels:
        return repartition_feed_lines(feed_lines.filter(F.col("metric").isin(*metrics)))
    label_bits = {
        label: 1 << n for n, label in enumerate(dict.fromkeys([*metrics, *ALL_METRICS]))
    }
    requested_mask = sum(label_bits[metric] for metric in set(metrics))
    unknown_bit = 1 << len(label_bits)
    label = F.coalesce(
        *(F.when(F.col("metric") == k, v) for k, v in label_bits.items()),
        F.lit(unknown_bit),
    )
    split_bit = F.expr(f"shiftleft(1L, spark_partition_id() % {_MAX_SPLITS_COUNTED})")
    observed_mask, nonempty_splits = (
        feed_lines.select("file_id", label.alias("labels"), split_bit.alias("splits"))
        .groupBy("file_id")
        .agg(*(F.bit_or(name).alias(name) for name in ("labels", "splits")))
        .filter(F.col("labels").bitwiseAND(requested_mask) != 0)
        .agg(F.zeroifnull(F.bit_or("labels")), F.bit_count(F.bit_or("splits")))
        .first()
    )
    if not observed_mask & unknown_bit:
        labels = [
            label
            for label, bit in label_bits.items()
            if bit & (requested_mask | observed_mask)
        ]
        feed_lines = feed_lines.filter(F.col("metric").isin(labels))
    return repartition_feed_lines(
        feed_lines, None if nonempty_splits == _MAX_SPLITS_COUNTED else nonempty_splits
    )


def with_quality_grades(cells: DataFrame, *, repair: bool = True) -> DataFrame:
    """Add a ``grade`` from :data:`QUALITY_GRADES` and a numeric ``value``, null if unusable."""
    is_valid = is_plausible("number")
    restored = F.when(F.lit(repair) & ~is_valid, restore_decimal_point("cell"))
    grade = (
        F.when(is_valid, "valid")
        .when(is_plausible("restored"), "repaired")
        .when(F.col("number").isNotNull(), "rejected")
        .when(F.trim("cell") != "", "junk")
        .otherwise("empty")
    )
    value = F.expr(
        "CASE grade WHEN 'valid' THEN number WHEN 'repaired' THEN restored END"
    )
    return (
        cells.withColumn("number", evaluate_once(parsing.parse_finite_number("cell")))
        .withColumn("restored", evaluate_once(restored))
        .withColumn("grade", grade)
        .withColumn("value", value)
        .drop("number", "restored")
    )


class _FileMetadata(NamedTuple):
    lines: DataFrame
    headers: LookupTable


class Feed:
    """Reader that parses lines from multiple wide files, each using its own header.

    Headers are parsed once and joined to the lines, so a file never has to fit in one task and
    its lines may be stored in any order. Files for unrequested metrics are pruned at scan time,
    and a downstream filter on ``ts_utc`` is pushed below the header join. ``only_files``, a
    DataFrame of ``file_id`` values, restricts the feed to those files.

    Passing the output of :func:`parse_file_headers` as ``headers`` saves one scan. Setting
    ``mixed_labels=False`` saves another, but requires all lines of a file to share one metric.
    """

    def __init__(
        self,
        feed_lines: DataFrame,
        only_files: DataFrame | None = None,
        *,
        headers: DataFrame | None = None,
        mixed_labels: bool = True,
    ):
        self._lines = feed_lines
        self._only_files = only_files
        self._headers = headers
        self._mixed_labels = mixed_labels
        self._by_metrics: dict[frozenset, _FileMetadata] = {}

    def headers(self, metrics: Sequence[str] = ()) -> DataFrame:
        """Return parsed headers for all files, or at least for those matching ``metrics``."""
        return self._files(metrics).headers.table.filter(F.col("cities").isNotNull())

    def lines(
        self, metrics: Sequence[str] = (), *, by_month: bool = False
    ) -> DataFrame:
        """Return lines joined to their file's header, if any, with ``ts_utc`` set on data lines.

        ``metrics`` selects files as in :meth:`headers`. ``by_month`` rebalances the lines so that
        each partition holds a few months, or part of a large month.
        """
        lines, headers = self._files(metrics)
        ts_utc = F.when(
            ~parsing.is_header("line"), parsing.parse_line_timestamp("line")
        )
        parsed = lines.select(
            "file_id",
            "line_no",
            "line",
            F.col("metric").alias("filed_under"),
            evaluate_once(ts_utc).alias("ts_utc"),
        )
        join_type = "left" if self._only_files is None else "inner"
        if by_month and headers.is_small:
            parsed = _rebalance_by_month(parsed)
        joined = headers.join(
            parsed, ["file_id"], spread_by="line_no", how=join_type, counted=lines
        )
        return (
            _rebalance_by_month(joined) if by_month and not headers.is_small else joined
        )

    def cells(self, metrics: Sequence[str]) -> DataFrame:
        """Unpivot to one row per data line and column. ``cell`` is null for missing fields."""
        return (
            self.lines(metrics)
            .filter(F.col("metric").isin(*metrics) & F.col("ts_utc").isNotNull())
            .select(
                *_PROVENANCE_COLUMNS,
                F.posexplode(_zip_cities_with_cells()).alias("index", "column"),
            )
            .select(
                *_PROVENANCE_COLUMNS, (F.col("index") + 1).alias("position"), "column.*"
            )
        )

    def cells_and_bad_lines(self, metrics: Sequence[str]) -> DataFrame:
        """Return the :meth:`cells` and malformed non-header lines in a single pass.

        A malformed line has a ``fault``, a null ``city`` and its raw text in ``cell``. Rows are
        partitioned by month before unpivoting, as lines are much cheaper to shuffle than cells.
        """
        error_reason = F.when(F.col("cities").isNull(), "no_header").when(
            F.col("ts_utc").isNull(), "bad_timestamp"
        )
        raw_entry = F.struct(
            F.lit(None).cast("string").alias("city"), F.col("line").alias("cell")
        )
        entries = F.when(F.col("fault").isNull(), _zip_cities_with_cells()).otherwise(
            F.array(raw_entry)
        )
        return (
            self.lines(metrics, by_month=True)
            .withColumns(
                {"metric": F.coalesce("metric", "filed_under"), "fault": error_reason}
            )
            .filter(F.col("metric").isin(*metrics) & ~parsing.is_header("line"))
            .select(*_PROVENANCE_COLUMNS, "fault", F.inline(entries))
        )

    def descriptions(self) -> DataFrame:
        """Return ``city``, ``ts_utc`` and ``description`` (null if empty) per description cell."""
        return self.cells([DESCRIPTION]).select("city", "ts_utc", cell_description())

    def numbers(self, metrics: Sequence[str] = NUMERIC_METRICS) -> DataFrame:
        """Return cells that parse to a finite ``value``, without range checks or repairs."""
        parsed = self.cells(metrics).withColumn(
            "value", evaluate_once(parsing.parse_finite_number("cell"))
        )
        return parsed.filter(F.col("value").isNotNull()).drop("cell")

    def graded_cells(self) -> DataFrame:
        """Return all numeric cells, graded by :func:`with_quality_grades`."""
        return with_quality_grades(self.cells(NUMERIC_METRICS))

    def _files(self, metrics: Sequence[str]) -> _FileMetadata:
        cache_key = frozenset(metrics)
        if cache_key not in self._by_metrics:
            if metrics:
                lines = filter_lines_by_metric(
                    self._lines, metrics, mixed_labels=self._mixed_labels
                )
            else:
                lines = repartition_feed_lines(self._lines)
            headers = self._headers
            if headers is None:
                headers = parse_file_headers(lines)
            elif metrics and not self._mixed_labels:
                headers = headers.filter(F.col("metric").isin(*metrics))
            if self._only_files is not None:
                headers = self._only_files.join(headers, "file_id", "left")
            self._by_metrics[cache_key] = _FileMetadata(lines, LookupTable(headers))
        return self._by_metrics[cache_key]


def cell_precedence() -> Column:
    """Return a struct that orders cell values by delivery time, then file, line and column."""
    return F.struct("delivered_at", "file_id", "line_no", "position", "value")


def cell_description() -> Column:
    """Return the raw ``cell`` as ``description``, converting empty strings to null."""
    return F.nullif("cell", F.lit("")).alias("description")


def _rebalance_by_month(lines: DataFrame) -> DataFrame:
    with_month = lines.withColumn(
        "month", F.trunc(F.col("ts_utc").cast("date"), "month")
    )
    return with_month.hint("rebalance", "month").drop("month")


def _zip_cities_with_cells() -> Column:
    values = F.slice(parsing.split_fields("line"), 2, F.size("cities"))
    return F.arrays_zip(F.col("cities").alias("city"), values.alias("cell"))
