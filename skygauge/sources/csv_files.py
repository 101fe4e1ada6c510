"""Read folders of raw CSV files into DataFrames of numbered lines.

Each wide-format file has its own columns, so Spark's CSV reader, which requires a single schema,
cannot be used. Files are read as text instead, and large files are split across tasks.
Each file is opened once; subsequent passes read a compressed copy in the shared folder.
"""

import posixpath
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skygauge import findings
from skygauge.filesystem import FileSystem, escape_glob
from skygauge.functions.plausibility import ALL_METRICS
from skygauge.operators.joins import LookupTable
from skygauge.operators.ranking import number_rows
from skygauge.session import tune_for_small_files, materialize, materialize_to_parquet

MANIFEST_SCHEMA = "file string, metric string"

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}
_CSV_READ_OPTIONS = _RECURSIVE_READ_OPTIONS | {
    "pathGlobFilter": "*.[cC][sS][vV]{,.gz,.bz2}"
}
_LAST_METRIC_PATTERN = f"^.*({'|'.join(ALL_METRICS)})"


def read_feed_files(
    spark: SparkSession,
    path: str,
    files: Sequence[str] | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Read the wide CSV files under ``path``, or only the given ``files``, as ``feed_lines``.

    A file's metric is the last metric name in its path relative to ``path`` (case-insensitive).
    A ``manifest`` mapping each relative ``file`` to a ``metric`` replaces this rule and allows any
    file name. If the metric cannot be determined, it is an empty string.

    ``network`` is the file's subfolder and ``delivered_at`` is its modification time.
    ``file_id`` is stable as more files arrive, and changes when the file is replaced.
    """
    folder = _get_base_folder(spark, path)
    paths = [path] if files is None else [f"{folder}/{file}" for file in files]
    reader = spark.read.options(
        **(_CSV_READ_OPTIONS if manifest is None else _RECURSIVE_READ_OPTIONS)
    )
    with tune_for_small_files(spark):
        text = reader.text(list(map(escape_glob, paths)))
    return feed_lines(_with_file_metadata(text, folder), manifest)


def list_feed_files(
    spark: SparkSession, path: str, manifest: DataFrame | None = None
) -> DataFrame:
    """List each file's ``file_id``, relative path ``file`` and ``metric`` without opening it."""
    options = _CSV_READ_OPTIONS if manifest is None else _RECURSIVE_READ_OPTIONS
    with tune_for_small_files(spark):
        listing = (
            spark.read.format("binaryFile").options(**options).load(escape_glob(path))
        )
        listing = materialize(
            listing.select(
                *_file_metadata_columns(spark, _get_base_folder(spark, path))
            )
        )
    return list_batch_files(listing, manifest)


def list_batch_files(text: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """List ``file_id``, ``file`` and ``metric`` for a :func:`stream_feed_text` micro-batch."""
    files = text.select("file", "modified_at", "size").distinct()
    return _with_metric_and_file_id(files, manifest).select("file_id", "file", "metric")


def warn_of_unknown_metrics(files: DataFrame) -> None:
    """Warn with a sample of the files that are skipped because their metric is unknown."""
    unknown_files = files.filter(~F.col("metric").isin(*ALL_METRICS)).select("file")
    findings.report_findings(
        unknown_files, "files of unknown metric are not loaded", strict=False
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest from a CSV file with the header ``file,metric``."""
    reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST", escape='"'
    )
    return reader.schema(MANIFEST_SCHEMA).csv(escape_glob(path))


def stream_feed_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream whole wide CSV files as they arrive. Pass each micro-batch to :func:`feed_lines`."""
    reader = spark.readStream.options(**_CSV_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(escape_glob(folder)), folder)


def feed_lines(text: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Convert text lines with file metadata to the ``feed_lines`` schema."""
    chunks = _with_metric_and_file_id(
        _batch_consecutive_lines(text), manifest
    ).withColumns(
        {
            "network": F.regexp_extract("file", "^(.*)/", 1),
            "delivered_at": _micros_to_utc_timestamp("modified_at"),
        }
    )
    return _with_line_numbers(chunks, "file_id", ["network", "metric", "delivered_at"])


def read_station_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the station CSV files under ``path`` as ``station_lines``, with IDs in file name order.

    The IDs are only valid within a single read. The stable identifiers are the relative path,
    ``file``, and ``modified_at``, in microseconds since the Unix epoch.
    """
    text = spark.read.options(**_CSV_READ_OPTIONS).text(escape_glob(path))
    lines = _with_line_numbers(
        _batch_consecutive_lines(
            _with_file_metadata(text, _get_base_folder(spark, path))
        ),
        "file",
        ["modified_at"],
    )
    files = number_rows(lines.select("file").distinct(), [], ["file"], "file_id")
    lines = LookupTable(files).join(lines, ["file"], spread_by="line_no")
    return lines.select("file_id", "line_no", "line", "file", "modified_at")


def _get_base_folder(spark: SparkSession, path: str) -> str:
    return (posixpath.dirname(path) or ".") if FileSystem(spark).is_file(path) else path


def _relative_path(spark: SparkSession, folder: str) -> Column:
    prefix = f"{FileSystem(spark).uri(folder).rstrip('/')}/"
    encoded_path = F.substr(F.col("_metadata.file_path"), F.lit(len(prefix) + 1))
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias("file")


def _file_metadata_columns(spark: SparkSession, folder: str) -> list[Column]:
    return [
        _relative_path(spark, folder),
        F.unix_micros("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size"),
    ]


def _with_file_metadata(text: DataFrame, folder: str) -> DataFrame:
    return text.select(
        *_file_metadata_columns(text.sparkSession, folder),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def _with_metric_and_file_id(files: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Add ``metric`` and ``file_id``. Changing a file's metric also makes it a new delivery."""
    if manifest is None:
        metric_from_path = F.regexp_extract(F.lower("file"), _LAST_METRIC_PATTERN, 1)
        files = files.withColumn("metric", metric_from_path)
    else:
        entries = manifest.select("file", "metric").distinct()
        conflicts = entries.groupBy("file").count().filter("count > 1")
        findings.report_findings(
            conflicts, "files with several metrics in the manifest", strict=True
        )
        files = files.join(entries, "file", "left").fillna({"metric": ""})
    metadata_hash = F.xxhash64("file", "modified_at", "size", "metric")
    return files.withColumn("file_id", F.shiftrightunsigned(metadata_hash, 1))


def _micros_to_utc_timestamp(microseconds: str) -> Column:
    since_epoch = F.col(microseconds) * F.expr("INTERVAL 1 MICROSECOND")
    return F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def _batch_consecutive_lines(text: DataFrame) -> DataFrame:
    """Return one row per chunk of consecutive ``lines``, with its offset in the split, ``before``.

    No shuffle is needed because a task reads each of its splits in order.
    """

    def chunk_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split, lines_read = None, 0
        for batch in filter(len, batches):
            splits = batch.select(["file", "split"])
            is_split_end = pc.or_(
                *(pc.not_equal(key[:-1], key[1:]) for key in splits.columns)
            )
            bounds = np.r_[0, np.flatnonzero(is_split_end) + 1, len(batch)]
            offsets = np.zeros(len(bounds) - 1, np.int64)
            offsets[0] = lines_read if splits[:1].to_pylist() == last_split else 0
            last_split = splits[-1:].to_pylist()
            lines_read = offsets[-1] + len(batch) - bounds[-2]
            chunks = batch.drop_columns("line").take(bounds[:-1])
            lines = pa.ListArray.from_arrays(bounds, batch["line"])
            yield chunks.append_column("before", pa.array(offsets)).append_column(
                "lines", lines
            )

    schema = text.drop("line").schema.toDDL()
    return text.mapInArrow(chunk_lines, f"{schema}, before long, lines array<string>")


def _with_line_numbers(
    chunks: DataFrame, file_key: str, metadata_columns: Sequence[str]
) -> DataFrame:
    """Return each ``line`` with ``metadata_columns`` and a 0-based ``line_no``, sorting no file.

    The offset lookup only holds splits after a file's first, so it grows with large files rather
    than with the number of files.
    """
    lines = chunks.select(
        file_key, *metadata_columns, "split", "before", F.posexplode("lines")
    )
    index_in_split = (F.col("before") + F.col("pos")).alias("place")
    with tune_for_small_files(chunks.sparkSession):
        lines = materialize_to_parquet(
            lines.select(
                file_key,
                *metadata_columns,
                "split",
                index_in_split,
                F.col("col").alias("line"),
            )
        )
    split_offset = F.sum("count").over(
        Window.partitionBy(file_key).orderBy("split")
    ) - F.col("count")
    splits = (
        lines.groupBy(file_key, "split").count().withColumn("earlier", split_offset)
    )
    offset_lookup = LookupTable(splits.filter("earlier > 0").drop("count"))
    lines = offset_lookup.join(
        lines, [file_key, "split"], spread_by="place", how="left"
    )
    line_no = (F.col("place") + F.zeroifnull("earlier")).alias("line_no")
    return lines.select(file_key, line_no, *metadata_columns, "line")
