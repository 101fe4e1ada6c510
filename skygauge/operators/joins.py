"""Joins between a large table and a lookup table whose size is not known in advance."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from skygauge.functions.clock import HOUR, time_bucket
from skygauge.session import materialize_with_aggregate

BROADCAST_LIMIT_SETTING = "spark.skygauge.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
# This many narrow rows can be sorted or grouped in a few hundred megabytes of memory.
ROWS_PER_TASK = 2_000_000

_WORD_BYTES = 8
_MIN_SALTS = 16
_SHARES_PER_PARTITION = 4
_SIDE_BYTES_PER_PARTITION = 64 * 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal_out(
    rows: DataFrame,
    keys: Sequence[Column | str],
    n_rows: int | None = None,
    per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by ``keys``, targeting at most ``per_task`` rows per partition on average.

    ``n_rows`` is an estimated row count; if omitted, the rows are counted. Aggregations whose
    grouping includes these keys then need no further shuffle, and scan tasks avoid sorting their
    whole split for a partial aggregation that barely reduces the data.
    """
    num_partitions = math.ceil((rows.count() if n_rows is None else n_rows) / per_task)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def total_bytes(schema: StructType) -> Column:
    """Build an aggregate expression for the total size in bytes of the columns in ``schema``."""
    row_bytes = " + ".join(
        _size_in_bytes_sql(f"`{f.name}`", f.dataType) for f in schema
    )
    return F.expr(f"coalesce(sum({_WORD_BYTES} + {row_bytes}), 0)")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is smaller than :func:`broadcast_limit`."""
    return df.agg(total_bytes(df.schema)).first()[0] < broadcast_limit(df.sparkSession)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its size in bytes, without running an extra job."""
    return materialize_with_aggregate(df, total_bytes(df.schema))


def salt_count(num_partitions: int, lookup_bytes: int) -> int:
    """Return the salt count: one per partition, limited by the cost of replicating the lookup."""
    max_replicas = num_partitions * _SIDE_BYTES_PER_PARTITION // max(lookup_bytes, 1)
    return max(min(num_partitions, max_replicas), _MIN_SALTS)


def _size_in_bytes_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression for the size of a value in Spark's row format."""
    if isinstance(data_type, StringType):
        content_size = f"octet_length({value})"
    elif isinstance(data_type, ArrayType):
        content_size = f"aggregate({value}, 0, (n, item) -> n + {_size_in_bytes_sql('item', data_type.elementType)})"
    elif isinstance(data_type, StructType):
        content_size = " + ".join(
            _size_in_bytes_sql(f"{value}.`{f.name}`", f.dataType) for f in data_type
        )
    else:
        return str(_WORD_BYTES)
    return f"{_WORD_BYTES} + coalesce({content_size}, 0)"


class LookupTable:
    """A lookup table, materialized and measured once, for batch or streaming joins.

    Below the broadcast limit it is broadcast, so the large table is not shuffled. Otherwise the
    join is salted. Salting spreads a hot key over several tasks and lets adaptive query execution
    split those further, since no later step can depend on the join's partitioning. For batch
    input, key frequencies are counted first so that only lookup rows for hot keys are replicated.
    """

    def __init__(self, table: DataFrame):
        spark = table.sparkSession
        self.table, size_bytes = materialize_with_size(table)
        self.is_small = size_bytes < broadcast_limit(spark)
        self._salts = salt_count(shuffle_partitions(spark), size_bytes)

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        *,
        spread_by: str,
        how: str = "inner",
        where: Column | None = None,
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Perform an inner or left equi-join, with an optional extra join condition ``where``.

        The salt is derived from ``spread_by``, a column of ``rows`` that varies within a key.
        ``counted`` optionally provides the same keys as ``rows`` in a form that is cheaper to count.
        """
        lookup_df, join_keys = self.table, list(on)
        if not self.is_small:
            rows, lookup_df = self._with_salt_counts(
                rows, join_keys, rows if counted is None else counted
            )
            num_salts = F.col("_salts")
            salt = F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
            rows = rows.withColumn("_salt", salt).drop("_salts")
            lookup_df = lookup_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            join_keys.append("_salt")
        lookup_df = lookup_df.withColumnsRenamed(
            {key: f"_side_{key}" for key in join_keys}
        )
        keys_match = F.expr(
            " AND ".join(f"`{key}` = `_side_{key}`" for key in join_keys)
        )
        return rows.join(
            lookup_df.hint("broadcast" if self.is_small else "merge"),
            keys_match if where is None else keys_match & where,
            how,
        ).drop("_salt", "_salts", *[f"_side_{key}" for key in join_keys])

    def _with_salt_counts(
        self, rows: DataFrame, keys: Sequence[str], counted: DataFrame
    ) -> list[DataFrame]:
        """Add ``_salts`` to ``rows`` and the lookup table, based on each key's share of the load."""
        tables = (rows, self.table)
        max_salts = F.lit(self._salts)
        if rows.isStreaming:
            return [table.withColumn("_salts", max_salts) for table in tables]
        key_aliases = [f"_hot_{key}" for key in keys]
        input_counts = counted.groupBy(*keys).count().toDF(*key_aliases, "asked")
        lookup_counts = self.table.groupBy(*keys).count().toDF(*key_aliases, "offered")
        load = F.expr("asked * coalesce(offered, 1) AS work")
        key_loads = input_counts.join(lookup_counts, key_aliases, "left").select(
            *key_aliases, load
        )
        key_loads, total_load = materialize_with_aggregate(
            key_loads, F.expr("coalesce(sum(work), 0)")
        )
        load_per_salt = max(
            total_load
            / (_SHARES_PER_PARTITION * shuffle_partitions(rows.sparkSession)),
            1,
        )
        num_salts = (
            F.least(F.ceil(F.col("work") / load_per_salt), max_salts)
            .cast("int")
            .alias("_salts")
        )
        hot_keys = F.broadcast(
            key_loads.filter(F.col("work") > load_per_salt).select(
                *key_aliases, num_salts
            )
        )
        is_hot_key = F.expr(" AND ".join(f"`{key}` <=> `_hot_{key}`" for key in keys))
        return [
            table.join(hot_keys, is_hot_key, "left")
            .drop(*key_aliases)
            .fillna({"_salts": 1})
            for table in tables
        ]


def anti_join(
    rows: DataFrame, exclusions: DataFrame, on: Sequence[str], time: str | None = None
) -> DataFrame:
    """Remove every row that matches ``exclusions``, preserving duplicates among the rest.

    ``DataFrame.subtract`` would deduplicate the result, and ``exceptAll`` would remove only as
    many copies as ``exclusions`` contains. Both sides may be large. If given, the ``time`` column
    must also match; excluded timestamps that are whole hours apart are packed into 64-bit masks.
    """
    if time is None:
        keys = exclusions.select(*on).distinct().hint("merge")
        return rows.join(keys, list(on), "left_anti").select(rows.columns)
    hour_offset = (time_bucket(time, HOUR) % 64).cast("int")
    hour_bit = F.call_function("shiftleft", F.lit(1).cast("long"), hour_offset)
    keys = [*map(F.col, on), F.col(time) - hour_offset * F.lit(HOUR)]
    key_aliases = [f"_key_{n}" for n in range(len(keys))]
    masks = exclusions.groupBy(keys).agg(F.bit_or(hour_bit)).toDF(*key_aliases, "_bits")
    masks, size_bytes = materialize_with_size(masks)
    if size_bytes < broadcast_limit(rows.sparkSession):
        masks = F.broadcast(masks)
    else:
        # A shuffle hash join avoids sorting the rows. Keep each task's build side broadcast-sized.
        num_partitions = max(
            shuffle_partitions(rows.sparkSession),
            1 + size_bytes // DEFAULT_BROADCAST_LIMIT,
        )
        rows = rows.repartition(num_partitions, *keys)
        masks = masks.repartition(num_partitions, *key_aliases).hint("shuffle_hash")
    key_conditions = [key == F.col(alias) for key, alias in zip(keys, key_aliases)]
    return rows.join(
        masks, [*key_conditions, hour_bit.bitwiseAND(F.col("_bits")) != 0], "left_anti"
    )
