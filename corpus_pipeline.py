"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
See each operator's docstring for how it handles null or empty text, null ids and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygauge.llm.decontamination import drop_contaminated
from skygauge.llm.line_dedup import remove_common_blocks
from skygauge.llm.near_duplicates import drop_near_duplicates
from skygauge.llm.queries import fit_toxicity, pack_documents, read
from skygauge.session import new_scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Documents with no words are kept."""
    return fit_toxicity(docs, read(spark, sf_dir, "labels")).drop_toxic(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document, and drop documents left with no words.

    ``n_chars`` is recomputed if present, and is null for null text.
    """
    deduped_df = remove_common_blocks(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences. Null or empty text yields only an end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    Each stage writes to ``<output>/<stage>``, which must not exist. ``output`` defaults to a new
    path in the shared scratch directory.
    """
    output = output or new_scratch_path(spark)
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
