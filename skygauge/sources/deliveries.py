"""Sources of delivered wide-format files for incremental loads."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skygauge.session import materialize, materialize_to_parquet
from skygauge.sources import csv_files
from skygauge.weather.feed import Feed, parse_file_headers


class DeliverySource(Protocol):
    """A source that can list its files cheaply and read a subset of them."""

    spark: SparkSession

    def files(self) -> DataFrame:
        """List each delivery's ``file_id`` and ``file``, a name that is stable across versions."""

    def lines(self, files: DataFrame) -> DataFrame:
        """Return the ``feed_lines`` of ``files``, possibly including lines from other files."""

    def feed(self, files: DataFrame) -> Feed:
        """Return a :class:`Feed` restricted to ``files``."""
        return Feed(self.lines(files), only_files=files)


def _file_id_range_filter(files: DataFrame) -> Column:
    min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).first()
    return F.col("file_id").between(F.lit(min_id), F.lit(max_id))


class FeedTable(DeliverySource):
    """A delivery source backed by a ``feed_lines`` table."""

    def __init__(self, feed_lines: DataFrame):
        self.spark = feed_lines.sparkSession
        self._lines = feed_lines

    def files(self) -> DataFrame:
        """List files by scanning only their IDs, which also serve as file names."""
        file_ids = self._lines.select("file_id").distinct()
        return file_ids.withColumn("file", F.col("file_id").cast("string"))

    def lines(self, files: DataFrame) -> DataFrame:
        """Filter lines to the ID range of ``files``, allowing predicate pushdown."""
        return self._lines.filter(_file_id_range_filter(files))


class FeedSnapshot(FeedTable):
    """A point-in-time snapshot of a folder's files, with headers parsed once.

    If there are more than ``files_per_batch`` files, their lines are range-partitioned by
    ``file_id`` and rewritten, so that each batch of a load can skip the other batches' data.
    """

    def __init__(self, files: DataFrame, feed_lines: DataFrame, files_per_batch: int):
        self._is_batched = files.count() > files_per_batch
        if self._is_batched:
            feed_lines = materialize_to_parquet(
                feed_lines.repartitionByRange("file_id", "line_no")
            )
        super().__init__(feed_lines)
        self._files = files
        self._headers = materialize(parse_file_headers(self.all_lines()))

    def files(self) -> DataFrame:
        """Return the listing captured from :meth:`FeedFolder.files`."""
        return self._files

    def all_lines(self) -> DataFrame:
        """Return the ``feed_lines`` of every file."""
        return self._lines

    def headers(self) -> DataFrame:
        """Return the :func:`parse_file_headers` result for every file that has a header."""
        return self._headers

    def feed(self, files: DataFrame) -> Feed:
        """Build a feed without scanning lines, as headers are known and files have one metric."""
        headers = (
            self._headers.filter(_file_id_range_filter(files))
            if self._is_batched
            else self._headers
        )
        return Feed(
            self.lines(files), only_files=files, headers=headers, mixed_labels=False
        )


class FeedFolder(DeliverySource):
    """A delivery source backed by wide CSV files under ``path``, with an optional ``manifest``.

    A replaced file has a different modification time or size, so it counts as a new delivery.
    """

    def __init__(
        self, spark: SparkSession, path: str, manifest: DataFrame | None = None
    ):
        self.spark = spark
        self._path = path
        self._manifest = manifest

    def files(self) -> DataFrame:
        """List files and their ``metric`` without opening them, warning about unknown metrics."""
        listing = materialize(self._listed())
        csv_files.warn_of_unknown_metrics(listing)
        return listing

    def lines(self, files: DataFrame) -> DataFrame:
        """Read only ``files``. They form one bounded batch, so their paths are safe to collect."""
        file_rows = (
            self._listed().join(files, "file_id", "left_semi").select("file").collect()
        )
        paths = [row.file for row in file_rows]
        return csv_files.read_feed_files(self.spark, self._path, paths, self._manifest)

    def all_lines(self) -> DataFrame:
        """Return the ``feed_lines`` of every file, warning about unknown metrics."""
        self.files()
        return self._read()

    def snapshot(self, files_per_batch: int) -> FeedSnapshot:
        """List and read the whole folder once, for reuse across multiple full loads."""
        return FeedSnapshot(self.files(), self._read(), files_per_batch)

    def _read(self) -> DataFrame:
        return csv_files.read_feed_files(
            self.spark, self._path, manifest=self._manifest
        )

    def _listed(self) -> DataFrame:
        return csv_files.list_feed_files(self.spark, self._path, self._manifest)
