"""Partitioned tables with exactly-once appends and upserts.

Overwriting files in place loses data if the job fails midway. Instead, each change is a regular
Spark write to a new directory, followed by a commit file listing the table's current directories::

    <path>/write=3f2a.../year=2017/month=6/part-....parquet
    <path>/_commits/00000002.json

Uncommitted output is never read, and unaffected partitions are not rewritten.
Concurrent writers to the same table are not supported.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skygauge.filesystem import FileSystem, escape_glob
from skygauge.operators.joins import (
    ROWS_PER_TASK,
    broadcast_limit,
    deal_out,
    total_bytes,
)
from skygauge.session import (
    SMALL_SPLIT_SETTINGS,
    CONCURRENT_WRITER_SETTINGS,
    default_settings,
    tune_for_small_files,
)

Partition = tuple[int, ...]

BY_MONTH = ("year", "month")
# For merge targets: a late-arriving row rewrites one day instead of a whole month.
BY_DAY = (*BY_MONTH, "day")

_SLICES_PER_TASK = 8


class BatchId(NamedTuple):
    """Idempotency key that makes a replayed write a no-op. Numbers must increase per writer."""

    writer: str
    number: int = 0


class ChangeStats(NamedTuple):
    """Per-partition row counts of a change, and whether its keys are small enough to broadcast."""

    rows: Counter[Partition]
    is_small: bool


class _AffectedPartitions(NamedTuple):
    """Affected partitions, split into candidate matches (``near``) and other rows (``apart``)."""

    partitions: set[Partition]
    near: DataFrame
    apart: DataFrame
    is_small: bool = False
    arriving: Counter[Partition] | None = None


@dataclass(frozen=True)
class _Commit:
    partition_by: list[str]
    file_format: str
    version: int = 0
    schema: str = ""
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)


def _parse_partition_path(relative_path: str) -> Partition:
    return tuple(int(segment.split("=")[1]) for segment in relative_path.split("/")[1:])


def _find_new_rows(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    new_df = incoming_df.dropDuplicates(list(keys)).join(
        existing_df.select(*keys), list(keys), "left_anti"
    )
    return new_df.select(incoming_df.columns)


class StoredTable:
    """A table at ``path``, partitioned by non-null integer columns such as year and month.

    The first commit records the layout, so an existing table can be opened by path alone.
    All ``keys`` columns must be non-null, and rows with equal keys must be in the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.path = path
        self._spark = spark
        self._files = FileSystem(spark)
        commit_files = self._files.names(f"{path}/_commits", "*.json")
        self._known = _Commit(list(partition_by), file_format)
        if commit_files:
            self._known = self._load(int(commit_files[-1].removesuffix(".json")))
        self._partition_by = self._known.partition_by
        self._format = self._known.file_format

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._current().version > 0

    def is_empty(self) -> bool:
        """Return whether the table has no data directories. Empty partitions have no directory."""
        return not self._current().folders

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        if batch is None:
            return False
        return self._current().last_batches.get(batch.writer, -1) >= batch.number

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {_parse_partition_path(folder) for folder in self._current().folders}

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """Return the data directories of the current snapshot, for external readers."""
        return [
            f"{self.path}/{folder}"
            for folder in self._current().folders
            if partitions is None or _parse_partition_path(folder) in partitions
        ]

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories, safe to delete while no job uses the table."""
        active_dirs = {folder.split("/")[0] for folder in self._current().folders}
        write_dirs = self._files.names(self.path, "write=*")
        return [
            f"{self.path}/{write_dir}"
            for write_dir in write_dirs
            if write_dir not in active_dirs
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        if not self.exists():
            raise FileNotFoundError(f"no stored table at {self.path}")
        schema = StructType.fromJson(json.loads(self._current().schema))
        paths = [escape_glob(folder) for folder in self.folders(partitions)]
        reader = self._spark.read.format(self._format).schema(schema)
        with tune_for_small_files(self._spark):
            return reader.option("basePath", self.path).load(paths).select(schema.names)

    def measure(self, df: DataFrame, keys: Sequence[str]) -> ChangeStats:
        """Compute change statistics in one scan. Pass the result as ``stats`` to avoid a rescan."""
        key_bytes = total_bytes(df.select(*keys).schema)
        partition_sizes = (
            df.groupBy(self._partition_by).agg(F.count("*"), key_bytes).collect()
        )
        can_broadcast = sum(row[-1] for row in partition_sizes) < broadcast_limit(
            self._spark
        )
        return ChangeStats(
            Counter({row[:-2]: row[-2] for row in partition_sizes}), can_broadcast
        )

    def rows_near(
        self, df: DataFrame, keys: Sequence[str], stats: ChangeStats | None = None
    ) -> DataFrame:
        """Return existing rows that match ``df`` on ``keys``. May include non-matching rows."""
        return self._overlap(df, keys, stats).near

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace(df, batch, partitions=())

    def append_reduced(
        self,
        df: DataFrame,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
        stats: ChangeStats | None = None,
    ) -> None:
        """Append ``df`` after applying ``reduce_fn``, which groups by mostly distinct ``keys``."""
        if not self.holds(batch):
            row_counts = stats.rows if stats else self._counts(df)
            self._commit(
                *self._write_reduced(df, row_counts, keys, reduce_fn), batch, ()
            )

    def replace(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with ``df``."""
        if not self.holds(batch):
            dropped = self.partitions() if partitions is None else partitions
            self._commit(self._write(df), df.schema, batch, dropped)

    def adopt(
        self, source_path: str, schema: StructType, batch: BatchId | None = None
    ) -> None:
        """Append a newly written directory by moving it into the table. Its layout must match.

        A missing ``source_path``, e.g. after an empty partitioned write, adds no rows.
        """
        if not self.holds(batch):
            write_dir = f"write={uuid.uuid4().hex}"
            if self._files.exists(source_path):
                self._files.move(source_path, f"{self.path}/{write_dir}")
            self._commit(write_dir, schema, batch, dropped=())

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
        *,
        mostly_distinct: bool = False,
    ) -> None:
        """Merge ``changes`` with the existing rows using ``reduce_fn``, which groups by ``keys``.

        If ``mostly_distinct`` is set, a large change is aggregated only after the shuffle.
        """
        if self.holds(batch):
            return
        (
            affected_partitions,
            candidate_df,
            unaffected_df,
            can_broadcast,
            incoming_counts,
        ) = self._overlap(changes, keys)
        combined_df = changes.unionByName(candidate_df)
        if can_broadcast or not mostly_distinct:
            self.replace(
                reduce_fn(combined_df).unionByName(unaffected_df),
                batch,
                affected_partitions,
            )
        else:
            row_counts = (
                incoming_counts + self._counts(candidate_df)
                if incoming_counts
                else self._counts(changes)
            )
            self._commit(
                *self._write_reduced(combined_df, row_counts, keys, reduce_fn),
                batch,
                affected_partitions,
            )

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], batch: BatchId | None = None
    ) -> None:
        """Insert ``changes``, replacing all existing rows that match on ``keys``."""
        if not self.holds(batch):
            affected_partitions, candidate_df, unaffected_df, *_ = self._overlap(
                changes, keys
            )
            unmatched_df = candidate_df.join(
                changes.select(*keys), list(keys), "left_anti"
            )
            self.replace(
                changes.unionByName(unmatched_df).unionByName(unaffected_df),
                batch,
                affected_partitions,
            )

    def insert_new(
        self, df: DataFrame, keys: Sequence[str], batch: BatchId | None = None
    ) -> None:
        """Deduplicate ``df`` on ``keys`` and insert the rows whose keys are not in the table."""
        if self.holds(batch):
            return
        affected = self._overlap(df, keys)
        if affected.partitions:
            self.append(_find_new_rows(affected.near, df, keys), batch)
        elif self._partition_by:
            row_counts = affected.arriving or self._counts(df)
            self._commit(
                self._write_distinct(df, row_counts, keys), df.schema, batch, ()
            )
        else:
            self.append_reduced(
                df,
                keys,
                lambda shuffled_df: shuffled_df.dropDuplicates(list(keys)),
                batch,
            )

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate ``df`` on ``keys`` and return the rows whose keys are not in the table."""
        return _find_new_rows(self.rows_near(df, keys), df, keys)

    def compact(self) -> None:
        """Compact the table into a few files under one directory that standard readers can open."""
        df = self.read()
        self.replace(df if self._partition_by else df.hint("rebalance"))

    def _overlap(
        self, changes: DataFrame, keys: Sequence[str], stats: ChangeStats | None = None
    ) -> _AffectedPartitions:
        """Find affected partitions, broadcasting a small change's keys to isolate matching rows."""
        empty_df = self.read(()) if self.exists() else changes.limit(0)
        if self.is_empty():
            return _AffectedPartitions(set(), empty_df, empty_df)
        change_keys_df = changes.select(*keys)
        incoming_counts, can_broadcast = stats or self.measure(changes, keys)
        affected_partitions = self.partitions() & set(incoming_counts)
        existing_df = self.read(affected_partitions)
        if not can_broadcast:
            return _AffectedPartitions(
                affected_partitions, existing_df, empty_df, arriving=incoming_counts
            )
        matched_df, unmatched_df = (
            existing_df.join(F.broadcast(change_keys_df), list(keys), how)
            for how in ("left_semi", "left_anti")
        )
        return _AffectedPartitions(
            affected_partitions,
            matched_df,
            unmatched_df,
            is_small=True,
            arriving=incoming_counts,
        )

    def _counts(self, df: DataFrame) -> Counter[Partition]:
        partition_sizes = df.groupBy(self._partition_by).count().collect()
        return Counter({row[:-1]: row[-1] for row in partition_sizes})

    def _write_reduced(
        self,
        df: DataFrame,
        row_counts: Counter[Partition],
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> tuple[str, StructType]:
        """Aggregate and write with a single shuffle, unless a partition is too large for a task."""
        fits_in_task = (
            bool(self._partition_by)
            and max(row_counts.values(), default=0) <= 2 * ROWS_PER_TASK
        )
        reduced_df = reduce_fn(
            deal_out(
                df, self._partition_by if fits_in_task else keys, row_counts.total()
            )
        )
        with default_settings(df.sparkSession, SMALL_SPLIT_SETTINGS):
            return self._write(reduced_df, is_gathered=fits_in_task), reduced_df.schema

    def _write_distinct(
        self, df: DataFrame, row_counts: Counter[Partition], keys: Sequence[str]
    ) -> str:
        """Deduplicate and write with a single shuffle, regardless of partition size.

        Partitions are split by key hash into buckets of bounded size, with a few buckets per task.
        """
        spark = df.sparkSession
        shuffle_cols = self._partition_by
        bucket_counts = {
            key: math.ceil(n * _SLICES_PER_TASK / ROWS_PER_TASK)
            for key, n in row_counts.items()
        }
        if max(bucket_counts.values(), default=1) > 1:
            bucket_counts_df = spark.createDataFrame(
                [(*key, n) for key, n in bucket_counts.items()],
                [*shuffle_cols, "_slices"],
            )
            bucket_id = F.pmod(F.xxhash64(*keys), F.col("_slices")).alias("_slice")
            df = df.join(F.broadcast(bucket_counts_df), shuffle_cols).select(
                *df.columns, bucket_id
            )
            shuffle_cols = [*shuffle_cols, "_slice"]
        num_tasks = max(
            sum(bucket_counts.values()) // _SLICES_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
        deduplicated_df = df.repartition(num_tasks, *shuffle_cols).dropDuplicates(
            list(dict.fromkeys([*shuffle_cols, *keys]))
        )
        with default_settings(spark, SMALL_SPLIT_SETTINGS | CONCURRENT_WRITER_SETTINGS):
            return self._write(deduplicated_df.drop("_slice"), is_gathered=True)

    def _write(self, df: DataFrame, is_gathered: bool = False) -> str:
        write_dir = f"write={uuid.uuid4().hex}"
        if self._partition_by and not is_gathered:
            # Rebalance to avoid small files while splitting partitions too large for one task.
            df = df.hint("rebalance", *sorted(self._partition_by))
        df.write.partitionBy(self._partition_by).format(self._format).save(
            f"{self.path}/{write_dir}"
        )
        return write_dir

    def _commit(
        self,
        write_dir: str,
        schema: StructType,
        batch: BatchId | None,
        dropped: Collection[Partition],
    ) -> None:
        previous_commit = self._current()
        retained_dirs = [
            folder
            for folder in previous_commit.folders
            if _parse_partition_path(folder) not in dropped
        ]
        added_dirs = self._files.names(
            self.path, "/".join([write_dir] + ["*=*"] * len(self._partition_by))
        )
        commit = _Commit(
            self._partition_by,
            self._format,
            version=previous_commit.version + 1,
            schema=schema.json(),
            folders=retained_dirs + added_dirs,
            last_batches=previous_commit.last_batches
            | ({batch.writer: batch.number} if batch else {}),
        )
        self._files.create_json(self._record(commit.version), asdict(commit))

    def _record(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"

    def _load(self, version: int) -> _Commit:
        return _Commit(**self._files.read_json(self._record(version)))

    def _current(self) -> _Commit:
        while self._files.exists(self._record(self._known.version + 1)):
            self._known = self._load(self._known.version + 1)
        return self._known
