"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

Shared line hashes identify candidate pairs, patience diff aligns each pair, and the matching blocks
are removed from the document with the higher id. Only hashes are shuffled until the text is
rewritten. Long documents are split into overlapping sections to bound the work per pair.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skygauge.llm.corpus import (
    ROW_KEY,
    arrow_schema,
    join_findings,
    join_skewed,
    keyed_texts,
    iter_row_slices,
)
from skygauge.llm.patience import common_blocks
from skygauge.session import materialize

MAX_RARE_DOC_FREQUENCY = 32
SECTION_LINES = 256

_PAIRS_PER_BATCH = 512
_SECTION_SCHEMA = "doc_id long, text_hash long, numbers array<int>, lines array<long>"
_BLOCK_SCHEMA = (
    "doc_id long, text_hash long, source_id long, first_line int, last_line int"
)


def aligned_blocks(
    docs: DataFrame, max_rare_frequency: int = MAX_RARE_DOC_FREQUENCY
) -> DataFrame:
    """Find the blocks of lines in ``doc_id`` that also appear in an earlier ``source_id``.

    ``first_line`` and ``last_line`` are zero-based and inclusive. Lines are stripped before
    comparison and blank lines are skipped. Every non-blank line that appears in an earlier document
    is included in a block; there is no minimum length.

    A line is rare if it appears in at most ``max_rare_frequency`` sections. Each of those sections
    is paired with the previous one (its closest version) and with the first. For a frequent line,
    such as one with thousands of copies, each section is paired only with the first. This covers
    every section while keeping the number of pairs linear in the number of lines.
    """
    sections = materialize(_build_sections(docs))
    pairs = materialize(_find_candidate_pairs(sections, max_rare_frequency))
    pair_counts = pairs.groupBy("source").agg(F.count("*").alias("n_pairs"))
    sources = sections.select(
        F.col("section").alias("source"), F.col("lines").alias("earlier")
    )
    targets = pairs.join(sections, "section")
    section_pairs = join_skewed(
        targets, pair_counts.join(sources, "source"), ["source"], "n_pairs"
    )
    schema = arrow_schema(_BLOCK_SCHEMA)

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_BATCH):
                chunk = batch.slice(start, _PAIRS_PER_BATCH).to_pylist()
                blocks = [
                    block for pair in chunk for block in _align_section_pair(pair)
                ]
                yield pa.RecordBatch.from_pylist(blocks, schema)

    source_id = F.col("source.doc_id").alias("source_id")
    section_pairs = section_pairs.select(
        *ROW_KEY, source_id, "numbers", "lines", "earlier"
    )
    return section_pairs.mapInArrow(align_pairs, _BLOCK_SCHEMA)


def line_dedup_report(
    docs: DataFrame, max_rare_frequency: int = MAX_RARE_DOC_FREQUENCY
) -> DataFrame:
    """Return each row's ``n_lines``, ``n_removed``, earliest ``source_id`` and remaining ``text``.

    Lines found by :func:`aligned_blocks` are removed and all others are preserved, regardless of
    text length. Null and empty texts are unchanged. "Earlier" means a strictly lower id: rows with
    the same id are not deduplicated against each other, and rows with a null id are never matched.
    """
    removals = _find_lines_to_remove(docs, max_rare_frequency)
    joined, findings_col = join_findings(docs.select("doc_id", "text"), removals)
    removal = F.col(findings_col)
    n_lines = F.when(F.col("text") != "", F.size(F.split("text", "\n"))).otherwise(0)
    return joined.select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.array_size(removal["lines"]), F.lit(0))
        .cast("long")
        .alias("n_removed"),
        removal["source_id"].alias("source_id"),
        _remove_lines(removal["lines"]).alias("text"),
    )


def remove_common_blocks(
    docs: DataFrame, max_rare_frequency: int = MAX_RARE_DOC_FREQUENCY
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`line_dedup_report` and drop rows that become blank."""
    joined, findings_col = join_findings(
        docs, _find_lines_to_remove(docs, max_rare_frequency)
    )
    deduped = joined.withColumn("text", _remove_lines(F.col(findings_col)["lines"]))
    return deduped.filter(
        F.col(findings_col).isNull() | F.col("text").rlike(r"\S")
    ).drop(findings_col)


def _find_lines_to_remove(docs: DataFrame, max_rare_frequency: int) -> DataFrame:
    blocks = aligned_blocks(docs, max_rare_frequency)
    lines = blocks.withColumn("line", F.explode(F.sequence("first_line", "last_line")))
    return lines.groupBy(ROW_KEY).agg(
        F.collect_set("line").alias("lines"), F.min("source_id").alias("source_id")
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda index: F.get(lines, index)), "\n"
        )

    # Bind the split text to a lambda argument so it is evaluated once rather than once per line.
    deduped_text = F.transform(F.array(F.split("text", "\n")), join_remaining)[0]
    return F.when(line_numbers.isNull(), F.col("text")).otherwise(deduped_text)


def _build_sections(docs: DataFrame) -> DataFrame:
    schema = arrow_schema(_SECTION_SCHEMA)

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in iter_row_slices(batches):
            records = [
                row | s
                for row in rows.to_pylist()
                for s in _split_into_sections(row["text"])
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    texts = keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    section_key = F.struct(*ROW_KEY, F.col("numbers")[0].alias("first_line"))
    return (
        texts.mapInArrow(split_texts, _SECTION_SCHEMA)
        .distinct()
        .withColumn("section", section_key)
    )


def _split_into_sections(text: str) -> Iterator[dict]:
    """Yield sections that overlap by one line, so blocks can span blank lines at a boundary."""
    stripped = [line.strip() for line in text.split("\n")]
    line_numbers = [number for number, line in enumerate(stripped) if line]
    for start in range(0, len(line_numbers), SECTION_LINES):
        chunk = line_numbers[start : start + SECTION_LINES + 1]
        yield {"numbers": chunk, "lines": [_hash(stripped[number]) for number in chunk]}


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)


def _find_candidate_pairs(sections: DataFrame, max_rare_frequency: int) -> DataFrame:
    anchors = F.array_distinct(F.slice("lines", 1, SECTION_LINES))
    postings = sections.select("section", F.explode(anchors).alias("anchor"))
    anchor_stats = postings.groupBy("anchor").agg(
        F.count("*").alias("n_holders"), F.min("section").alias("source")
    )
    with_first = join_skewed(
        postings, anchor_stats.filter("n_holders > 1"), ["anchor"], "n_holders"
    )
    previous = F.lag("section").over(Window.partitionBy("anchor").orderBy("section"))
    rare = with_first.filter(F.col("n_holders").between(3, max_rare_frequency))
    pairs = with_first.unionByName(rare.withColumn("source", previous)).select(
        "section", "source"
    )
    return pairs.filter(F.col("source.doc_id") < F.col("section.doc_id")).distinct()


def _align_section_pair(pair: dict) -> Iterator[dict]:
    """Yield matching blocks. A diff preserves order, so re-diff unmatched lines to find moves."""
    line_hashes = pair["lines"]
    line_numbers = pair["numbers"]
    while blocks := common_blocks(pair["earlier"], line_hashes):
        for block in blocks:
            line_hashes[block.start : block.stop] = [None] * len(block)
            yield pair | {
                "first_line": line_numbers[block[0]],
                "last_line": line_numbers[block[-1]],
            }
