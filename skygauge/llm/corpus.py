"""Helpers for running vectorized kernels over documents and joining the results back."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skygauge.llm.arrays import SLICE_BYTES, iter_text_slices
from skygauge.operators.joins import broadcast_limit, materialize_with_size

# Including the text hash identifies a row even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]

HOT_KEYS = 4096

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the :data:`ROW_KEY` columns and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def hash_sample(rows: DataFrame, size: int, *by: str) -> DataFrame:
    """Sample the ``size`` rows with the lowest hash of ``by``, regardless of partitioning."""
    hash_fraction = F.pmod(F.xxhash64(*by), 1 << 48) / (1 << 48)
    candidates = rows.where(hash_fraction < (2 * size + 1000) / max(rows.count(), 1))
    return candidates.orderBy(hash_fraction, *by).limit(size)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Mapping, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays keyed by column name."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for field in schema
        for values in [columns[field.name]]
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def limit_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    The JVM and each worker hold several off-heap copies of a batch and retain that memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release a worker's unused memory to the operating system.

    Workers are reused across tasks, so the Arrow and NumPy pools would otherwise stay at peak size.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    kernel: Callable[..., Mapping], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to one struct per row.

    ``kernel`` receives whole texts in slices of about ``slice_bytes``, so task memory depends on
    the longest text rather than the partition size.
    """
    limit_batches(SparkSession.active())
    output_schema = arrow_schema(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        batches = [
            record_batch(
                kernel(texts, *(c.slice(start, len(texts)) for c in columns[1:])),
                output_schema,
            )
            for start, texts in iter_text_slices(columns[0], slice_bytes)
        ]
        release_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.arrow_udf(apply, StructType.fromDDL(schema))


def iter_row_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield size-bounded ``(rows, texts)`` slices of a partition's batches."""
    release_memory()
    for batch in batches:
        for start, texts in iter_text_slices(batch["text"], slice_bytes):
            yield batch.slice(start, len(texts)), texts
        release_memory()


def flat_map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch, pa.Array], Mapping],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` per slice like :func:`make_text_udf`, allowing any number of output rows."""
    limit_batches(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            record_batch(kernel(*row_slice), output_schema)
            for row_slice in iter_row_slices(batches, slice_bytes)
        )

    return rows.mapInArrow(apply, schema)


def materialize_join_side(side: DataFrame) -> DataFrame:
    """Materialize a join side, hinting broadcast if under the size limit and sort-merge if not."""
    side, size = materialize_with_size(side)
    return side.hint(
        "broadcast" if size < broadcast_limit(side.sparkSession) else "merge"
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join findings, at most one per :data:`ROW_KEY`, to their documents as a struct column.

    Return the joined DataFrame and the struct column's name, chosen not to collide with ``docs``.
    """
    col_name = "finding"
    while col_name in map(str.lower, docs.columns):
        col_name += "_"
    finding = F.col(col_name)
    same_id = F.col("doc_id").cast("long").eqNullSafe(finding["doc_id"])
    same_text = F.xxhash64(text_or_empty()) == finding["text_hash"]
    side = materialize_join_side(findings.select(F.struct("*").alias(col_name)))
    return docs.join(side, same_id & same_text, how), col_name


def join_skewed(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    weight_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run a skew-aware inner or left join to ``side``, which has one narrow row per join key.

    ``weight_col`` holds each key's match count. If ``side`` exceeds the broadcast limit, its top
    :data:`HOT_KEYS` keys are still broadcast, so no shuffled key accounts for more than
    ``1 / HOT_KEYS`` of the rows. In that case ``rows`` is scanned twice.
    """
    (side, size), on = materialize_with_size(side), list(on)
    if size < broadcast_limit(side.sparkSession):
        return rows.join(F.broadcast(side), on, how)
    hot_side = F.broadcast(side.orderBy(F.desc(weight_col), *on).limit(HOT_KEYS))
    shuffle_joined = rows.join(hot_side, on, "left_anti").join(
        side.hint("merge"), on, how
    )
    return rows.join(hot_side, on).unionByName(shuffle_joined)
