"""Exact substring deduplication: remove long word spans that occur in an earlier document.

Candidate source passages are partitioned into reference shards of bounded size, and each shard is
indexed by a suffix automaton. Documents are streamed through the automata block by block to compute
matching statistics, and maximal spans that meet the length threshold are removed.

The most referenced shard is broadcast to avoid shuffling the many copies of a hot passage.
Total shard size grows with the corpus, so every other shard is built in the task that receives its
candidate blocks, as determined by :mod:`~skygauge.llm.block_routing`.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.llm.arrays import (
    Words,
    span_coverage_mask,
    expand_groups,
    from_buffers,
    group_sums,
    counts_to_offsets,
    to_python_rows,
)
from skygauge.llm.block_routing import BLOCK_WORDS, fingerprint_links
from skygauge.llm.corpus import (
    ROW_KEY,
    arrow_schema,
    join_findings,
    flat_map_texts,
    keyed_texts,
    materialize_join_side,
    iter_row_slices,
    make_text_udf,
)
from skygauge.llm.suffix_automaton import SuffixAutomaton
from skygauge.session import materialize

MIN_WORDS = 13
SHARD_BLOCKS = 1024
# Larger blocks are excluded from the broadcast shard to bound its size.
BROADCAST_BLOCK_BYTES = 4096

_BLOCK_KEY = ["doc_id", "block"]
_SOURCE_KEY = ["source_id", "source_block"]
_NEIGHBOURING_BLOCKS = 16
_BROADCAST_SHARD = -1
_SPAN_SCHEMA = "doc_id long, text_hash long, begin long, end long"


def repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_blocks: int = SHARD_BLOCKS
) -> DataFrame:
    """Find zero-based word spans ``[begin, end)`` that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Spans have at least ``min_words``
    words and may overlap. ``shard_blocks`` only affects how the work is partitioned.
    """
    texts = keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    full_texts = texts.withColumn("block", F.lit(0))
    coarse_links = materialize(
        fingerprint_links(full_texts, min_words, min(min_words // 2 + 2, min_words))
    )
    blocks = materialize(_extract_block_texts(texts, coarse_links, min_words))
    fine_links = fingerprint_links(blocks.filter("crowded"), min_words, min_words)
    links = (
        coarse_links.filter("NOT crowded")
        .union(fine_links)
        .filter("source_id < doc_id")
    )
    links = materialize(links.select(*_BLOCK_KEY, *_SOURCE_KEY))

    source_counts = materialize(
        links.groupBy(_SOURCE_KEY).count().toDF(*_BLOCK_KEY, "demand")
    )
    top_sources = F.broadcast(
        source_counts.orderBy(F.desc("demand"), *_BLOCK_KEY).limit(shard_blocks)
    )
    hot_blocks = _filter_broadcastable_blocks(
        blocks.join(top_sources, _BLOCK_KEY, "left_semi")
    )
    n_shards = source_counts.count() // shard_blocks + 1
    assigned = blocks.join(
        _assign_shards(links, hot_blocks, n_shards).hint("merge"), _BLOCK_KEY
    )
    assigned = assigned.select(*ROW_KEY, "block", "text", F.inline("seats"))
    is_broadcast = F.col("shard") == _BROADCAST_SHARD
    return _match_broadcast_shard(
        assigned.filter(is_broadcast), hot_blocks, min_words
    ).union(_match_routed_shards(assigned.filter(~is_broadcast), min_words))


def substring_dedup_report(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_blocks: int = SHARD_BLOCKS
) -> DataFrame:
    """Return ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row.

    Spans are matched against the full, original texts. Each is removed with its trailing
    whitespace; all other text is preserved, including repeats within a document. "Earlier" means a
    strictly smaller id: rows with equal ids are not deduplicated against each other, and rows with
    a null id are excluded from both sides of the match. Null text becomes an empty string.
    """
    spans = repeated_spans(docs, min_words, shard_blocks).groupBy(ROW_KEY)
    spans = spans.agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    spans = spans.select(*ROW_KEY, "spans.begin", "spans.end")
    joined, spans_col = join_findings(docs.select("doc_id", "text"), spans)
    dedup_udf = make_text_udf(
        _remove_spans, "n_words long, n_removed long, text string"
    )
    edited = joined.select(
        "doc_id",
        dedup_udf("text", f"{spans_col}.begin", f"{spans_col}.end").alias("edited"),
    )
    return edited.select("doc_id", "edited.*")


def _extract_block_texts(
    texts: DataFrame, links: DataFrame, min_words: int
) -> DataFrame:
    """Extract each linked block's ``text``, including the overlap that completes its last window."""

    def extract_blocks(batch: pa.RecordBatch, batch_texts: pa.Array) -> dict:
        words = Words.of(batch_texts)
        row_idx, packed_blocks = _flatten(batch["wanted"])
        in_bounds = packed_blocks // 2 * BLOCK_WORDS < words.counts[row_idx]
        row_idx, (block, crowded) = row_idx[in_bounds], np.divmod(
            packed_blocks[in_bounds], 2
        )
        first_word = words.offsets[row_idx] + block * BLOCK_WORDS
        last_word = (
            np.minimum(
                first_word + BLOCK_WORDS + min_words - 1, words.offsets[row_idx + 1]
            )
            - 1
        )
        data = words.data.tobytes()
        spans = zip(words.starts[first_word], words.ends[last_word])
        return {name: batch[name].take(row_idx) for name in ROW_KEY} | {
            "block": block,
            "crowded": crowded == 1,
            "text": [data[begin:end] for begin, end in spans],
        }

    linked_blocks = links.groupBy(_BLOCK_KEY).agg(
        F.max("crowded").cast("int").alias("crowded")
    )
    blocks_by_doc = linked_blocks.groupBy("doc_id").agg(
        F.expr("collect_list(2 * block + crowded) AS wanted")
    )
    schema = "doc_id long, text_hash long, block int, crowded boolean, text string"
    return flat_map_texts(
        texts.join(materialize_join_side(blocks_by_doc), "doc_id"),
        extract_blocks,
        schema,
    )


def _filter_broadcastable_blocks(blocks: DataFrame) -> DataFrame:
    """Keep small blocks with a single distinct text; duplicate ids can give a block several."""
    short_text = F.when(F.octet_length("text") <= BROADCAST_BLOCK_BYTES, F.col("text"))
    unique_text = F.when(F.min("text_hash") == F.max("text_hash"), F.max(short_text))
    return materialize(
        blocks.groupBy(_BLOCK_KEY).agg(unique_text.alias("text")).dropna()
    )


def _assign_shards(links: DataFrame, hot_blocks: DataFrame, n_shards: int) -> DataFrame:
    """Assign each block to the shard that indexes it and the shards it probes (``streamed``)."""
    hot_flags = F.broadcast(
        hot_blocks.select(*_BLOCK_KEY, F.lit(True)).toDF(*_SOURCE_KEY, "is_hot")
    )
    locality_hash = F.xxhash64(
        "source_id", F.floor(F.col("source_block") / _NEIGHBOURING_BLOCKS)
    )
    shard = F.when(F.col("is_hot"), _BROADCAST_SHARD).otherwise(
        F.pmod(locality_hash, n_shards)
    )
    endpoints = F.expr("stack(2, doc_id, block, true, source_id, source_block, false)")
    return (
        links.join(hot_flags, _SOURCE_KEY, "left")
        .select(shard.alias("shard"), endpoints.alias(*_BLOCK_KEY, "streamed"))
        .filter(F.col("streamed") | (F.col("shard") != _BROADCAST_SHARD))
        .groupBy(_BLOCK_KEY)
        .agg(F.collect_set(F.struct("shard", "streamed")).alias("seats"))
    )


def _match_broadcast_shard(
    blocks: DataFrame, shard: DataFrame, min_words: int
) -> DataFrame:
    passages = sorted((row.doc_id, _split_words(row.text)) for row in shard.collect())
    automaton_bc = blocks.sparkSession.sparkContext.broadcast(
        tuple(SuffixAutomaton.of(passages))
    )
    schema = arrow_schema(_SPAN_SCHEMA)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_row_slices(batches):
            spans = _iter_matching_spans(
                SuffixAutomaton(*automaton_bc.value), to_python_rows(batch), min_words
            )
            yield pa.RecordBatch.from_pylist(list(spans), schema)

    return blocks.mapInArrow(match_partition, _SPAN_SCHEMA)


def _match_routed_shards(blocks: DataFrame, min_words: int) -> DataFrame:
    """Repartition by shard and stream probe blocks through one automaton at a time per task."""
    schema = arrow_schema(_SPAN_SCHEMA)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch, _ in iter_row_slices(batches)
            for row in to_python_rows(batch)
        )
        for (_, streamed), group in itertools.groupby(
            rows, lambda r: (r["shard"], r["streamed"])
        ):
            if not streamed:
                passages = sorted({(row["doc_id"], row["text"]) for row in group})
                automaton = SuffixAutomaton.of(
                    (doc_id, _split_words(text)) for doc_id, text in passages
                )
                continue
            spans = _iter_matching_spans(automaton, group, min_words)
            while chunk := list(itertools.islice(spans, 10_000)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    by_shard = blocks.repartition("shard").sortWithinPartitions("shard", "streamed")
    return by_shard.mapInArrow(match_partition, _SPAN_SCHEMA)


def _split_words(text: str) -> list[bytes]:
    return text.encode().split()


def _iter_matching_spans(
    automaton: SuffixAutomaton, blocks: Iterable[dict], min_words: int
) -> Iterator[dict]:
    for row in blocks:
        word_offset = row["block"] * BLOCK_WORDS
        for begin, end in automaton.maximal_spans(
            _split_words(row["text"]), row["doc_id"], min_words
        ):
            yield row | {"begin": word_offset + begin, "end": word_offset + end}


def _flatten(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parent row indices and element values."""
    row_idx, _ = expand_groups(pc.list_value_length(column).fill_null(0).to_numpy())
    return row_idx, column.flatten().to_numpy().astype(np.int64)


def _remove_spans(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> dict:
    words = Words.of(texts)
    (row_idx, begins), (_, ends) = _flatten(begins), _flatten(ends)
    begins = begins + words.offsets[row_idx]
    ends = ends + words.offsets[row_idx]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(next_word_starts, words.byte_offsets[row_idx + 1])
    keep_mask = ~span_coverage_mask(words.starts[begins], byte_ends, len(words.data))
    return {
        "n_words": words.counts,
        "n_removed": group_sums(
            span_coverage_mask(begins, ends, len(words.starts)), words.offsets
        ),
        "text": from_buffers(
            words.data[keep_mask],
            counts_to_offsets(group_sums(keep_mask, words.byte_offsets)),
        ),
    }
