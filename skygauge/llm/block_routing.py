"""Finds, for each document block, earlier candidate blocks that it may duplicate text from.

Comparing every document against every corpus shard would be quadratic. Fingerprints narrow each
block down to a few candidate shards; actual matches are then verified on the words.

Block b of a text contains the windows starting at words 64b to 64b + 63. A fingerprint's location
is encoded as site 2b if its windows are all in that block, or 2b + 1 if they extend into the next.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.llm.arrays import (
    Words,
    buffers,
    expand_groups,
    from_buffers,
    mix64,
    rolling_hashes,
    run_start_mask,
)
from skygauge.llm.corpus import arrow_schema, record_batch, iter_row_slices

BLOCK_WORDS = 64
RECORDS_PER_CHUNK = 500_000

_FIELD_DTYPES = {"hashes": np.uint64, "doc_ids": np.int64, "sites": np.int32}
_PACKED_SCHEMA = "bucket long, hashes binary, doc_ids binary, sites binary"
_LINK_SCHEMA = (
    "doc_id long, block int, source_id long, source_block int, crowded boolean"
)
_BYTES_PER_WORD = 4

Records = tuple[np.ndarray, np.ndarray, np.ndarray]


def fingerprint_links(texts: DataFrame, window_size: int, ngram_size: int) -> DataFrame:
    """Link each block to the first block, by document id, that shares a fingerprint with it.

    ``texts`` has ``doc_id``, ``text_hash``, ``text`` and the ``block`` at which the text starts. A
    window's fingerprint is the minimum hash of its n-grams of ``ngram_size`` words, so identical
    windows always share one. A fingerprint with exactly two sites has only one possible link.
    With more, it is flagged ``crowded``: every site is linked, but unless ``ngram_size`` equals
    ``window_size``, an identical window may be at a site other than the first.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_records = (
        total_bytes / _BYTES_PER_WORD * 2 / (window_size - ngram_size + 2)
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(int(estimated_records / RECORDS_PER_CHUNK), parallelism)
    packed_schema = arrow_schema(_PACKED_SCHEMA)
    link_schema = arrow_schema(_LINK_SCHEMA)

    def bucket_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = (
            _compute_fingerprints(rows, text_slice, window_size, ngram_size)
            for rows, text_slice in iter_row_slices(batches)
        )
        for chunk in _iter_chunks(fingerprints):
            yield record_batch(
                _pack_by_bucket(_salt_hot_fingerprints(chunk), n_buckets), packed_schema
            )

    def link_bucket(bucket: pa.Table) -> pa.Table:
        columns = (
            buffers(bucket[name].cast(pa.large_binary()).combine_chunks())[0].view(
                dtype
            )
            for name, dtype in _FIELD_DTYPES.items()
        )
        return pa.Table.from_batches(
            [record_batch(_link_to_first_occurrence(*columns), link_schema)]
        )

    # Sort deterministically so that a retried task produces the same chunks and salted groups.
    sorted_texts = texts.sortWithinPartitions("doc_id", "block", "text_hash")
    return (
        sorted_texts.mapInArrow(bucket_fingerprints, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(link_bucket, _LINK_SCHEMA)
        .distinct()
    )


def _compute_fingerprints(
    rows: pa.RecordBatch, texts: pa.Array, window_size: int, ngram_size: int
) -> Records:
    words = Words.of(texts)
    ngram_hashes = rolling_hashes(words.hashes(), ngram_size)
    min_hashes = ngram_hashes[
        : max(len(ngram_hashes) - (window_size - ngram_size), 0)
    ].copy()
    for shift in range(1, window_size - ngram_size + 1):
        np.minimum(
            min_hashes, ngram_hashes[shift : shift + len(min_hashes)], out=min_hashes
        )
    text_idx, position = expand_groups(np.maximum(words.counts - window_size + 1, 0))
    min_hashes = min_hashes[words.offsets[text_idx] + position]
    block = position // BLOCK_WORDS
    dedup_idx = np.flatnonzero(run_start_mask(min_hashes, text_idx, block))
    min_hashes = min_hashes[dedup_idx]
    text_idx = text_idx[dedup_idx]
    block = block[dedup_idx]
    is_run_start = run_start_mask(min_hashes, text_idx)
    run_idx = np.cumsum(is_run_start) - 1
    spans_two_blocks = np.bincount(run_idx)[run_idx] == 2
    sites = 2 * (rows["block"].to_numpy()[text_idx] + block) + spans_two_blocks
    keep = is_run_start | ~spans_two_blocks
    return (
        mix64(min_hashes[keep]),
        rows["doc_id"].to_numpy()[text_idx[keep]],
        sites[keep].astype(np.int32),
    )


def _iter_chunks(batches: Iterator[Records]) -> Iterator[Records]:
    pending, n_records = [], 0
    for batch in batches:
        pending.append(batch)
        n_records += len(batch[0])
        if n_records >= RECORDS_PER_CHUNK:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, n_records = [], 0
    if n_records:
        yield tuple(map(np.concatenate, zip(*pending)))


def _salt_hot_fingerprints(records: Records) -> Records:
    """Salt hot fingerprints to avoid bucket skew. ``records`` must be sorted by document id.

    Only the first three documents per fingerprint keep the unsalted hash and can match across
    chunks. If there are more, all of them, including those three, are emitted with a
    chunk-specific salt so that they match each other.
    """
    order = np.argsort(records[0], kind="stable")
    hashes, doc_ids, sites = (column[order] for column in records)
    is_first = run_start_mask(hashes)
    group_idx = np.cumsum(is_first) - 1
    doc_rank = np.cumsum(run_start_mask(hashes, doc_ids))
    keep_unsalted = doc_rank - doc_rank[is_first][group_idx] < 3
    is_hot = np.bincount(group_idx, ~keep_unsalted)[group_idx] > 0
    salted = mix64(
        hashes[is_hot] ^ mix64(doc_ids[is_first][group_idx[is_hot]].view(np.uint64))
    )
    return (
        np.concatenate([hashes[keep_unsalted], salted]),
        np.concatenate([doc_ids[keep_unsalted], doc_ids[is_hot]]),
        np.concatenate([sites[keep_unsalted], sites[is_hot]]),
    )


def _pack_by_bucket(records: Records, n_buckets: int) -> dict:
    """Pack records into one row of binary arrays per bucket, sorted by id to compress well."""
    bucket = (records[0] % n_buckets).view(np.int64)
    order = np.lexsort((records[1], bucket))
    starts = np.flatnonzero(run_start_mask(bucket[order]))
    offsets = np.append(starts, len(order))
    return {"bucket": bucket[order[starts]]} | {
        name: from_buffers(
            column[order].view(np.uint8), offsets * column.itemsize, pa.large_binary()
        )
        for name, column in zip(_FIELD_DTYPES, records)
    }


def _link_to_first_occurrence(
    hashes: np.ndarray, doc_ids: np.ndarray, sites: np.ndarray
) -> dict:
    order = np.argsort(hashes)
    is_first = run_start_mask(hashes[order])
    order = order[~(is_first & np.roll(is_first, -1))]
    order = order[np.lexsort((sites[order], doc_ids[order], hashes[order]))]
    doc_ids = doc_ids[order]
    sites = sites[order]
    is_first = run_start_mask(hashes[order])
    group_idx = np.cumsum(is_first) - 1
    source_ids = doc_ids[is_first][group_idx]
    source_sites = sites[is_first][group_idx]
    spans_documents = np.bincount(group_idx, doc_ids != source_ids)[group_idx] > 0

    n_blocks = 1 + sites % 2
    n_source_blocks = 1 + source_sites % 2
    record_idx, pair_idx = expand_groups(n_blocks * n_source_blocks * spans_documents)
    return {
        "doc_id": doc_ids[record_idx],
        "block": sites[record_idx] // 2 + pair_idx % n_blocks[record_idx],
        "source_id": source_ids[record_idx],
        "source_block": source_sites[record_idx] // 2
        + pair_idx // n_blocks[record_idx],
        "crowded": np.bincount(group_idx)[group_idx[record_idx]] > 2,
    }
