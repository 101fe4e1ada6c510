"""Spark session setup, and shared storage for intermediate results that survives executor loss."""

import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

from skygauge.filesystem import escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Jobs run many short queries, which can reuse generated code cached under a single class loader.
SESSION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Parquet data expands about 20x in memory, so use small input splits to limit spilling.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}
# A task that writes only a few partitions can keep one writer open for each and skip the sort.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Avoid an extra shuffle when joining tables co-partitioned on a subset of the join keys.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def build_session(app_name: str = "skygauge") -> SparkSession:
    """Return the active session or create one. ``spark-submit`` sets the master and resources."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def default_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the config ``values`` that are not already set on the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager:
    """List and scan many small files with few tasks instead of Spark's one per directory."""
    parallelism = str(2 * spark.sparkContext.defaultParallelism)
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    return default_settings(
        spark, listing_settings | {"spark.sql.files.openCostInBytes": "32k"}
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skygauge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/skygauge-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, using far less disk than :func:`materialize`.

    The scratch directory is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(df.sparkSession)
    with default_settings(spark, SMALL_SPLIT_SETTINGS):
        df.write.option("parquet.block.size", 8 << 20).save(
            scratch_path, "parquet", compression="zstd"
        )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
    hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(escape_glob(scratch_path))


def materialize_with_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, int]:
    """:func:`materialize` ``df`` and evaluate ``agg_expr`` over it in the same pass."""
    observed_df = df.observe("total", agg_expr.cast("long"))
    materialized_df = materialize(observed_df)
    # An ``Observation`` would wait for a listener event, which a busy application may drop.
    return materialized_df, observed_df._jdf.queryExecution().observedMetrics().apply(
        "total"
    ).getLong(0)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
