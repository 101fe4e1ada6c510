"""Bin-pack document pieces into sequences, using exact fits first and then best-fit decreasing.

Pieces of equal length are interchangeable, so packing for the whole corpus is planned from the
length histogram. The sizes of the histogram and plan are bounded by the capacity, not the corpus.
Spark then ranks the pieces within each length and joins each rank to its slot in the plan.
"""

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.llm.corpus import materialize_join_side
from skygauge.operators.ranking import number_rows
from skygauge.session import materialize

_SLOT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout with ``lengths[n]`` pieces of each length n, repeated ``sequences`` times."""

    lengths: Counter
    sequences: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises an error. Extra columns are preserved, but existing ``sequence_id`` and ``offset``
    columns are replaced. Duplicate rows and null ids are packed like any other row. Pieces of equal
    length are assigned in id order.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = materialize(
        pieces.select(
            "length",
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    histogram = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    slots = np.array(list(_iter_slots(plan_sequences(histogram, capacity))), np.int64)
    slots = pa.table(list(slots.reshape(-1, len(_SLOT_COLUMNS)).T), names=_SLOT_COLUMNS)

    ranked = number_rows(
        rows, ["length"], ["row.doc_id", "row.piece", "serial"], "rank"
    )
    in_slot = F.expr("length = size AND rank >= first_rank AND rank < end_rank")
    return ranked.join(
        materialize_join_side(pieces.sparkSession.createDataFrame(slots)), in_slot
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * size AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that together hold exactly ``histogram[n]`` pieces of each length n.

    Each pattern starts with the longest remaining piece, is completed by up to three pieces that
    fill the gap exactly, and is repeated as often as the counts allow. Lengths with no exact fit
    fall back to best-fit decreasing.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")
    sum_index = _SumIndex(histogram, capacity)
    patterns, residual = [], {}
    while longest := sum_index.longest(capacity):
        if lengths := sum_index.complete(longest):
            n_sequences = min(
                sum_index.counts[n] // copies for n, copies in lengths.items()
            )
            patterns.append(PackingPattern(lengths, int(n_sequences)))
            for length, copies in lengths.items():
                sum_index.consume(length, copies * n_sequences)
        else:
            residual[longest] = int(sum_index.counts[longest])
            sum_index.consume(longest, residual[longest])
    return patterns + _best_fit_decreasing(residual, capacity)


class _SumIndex:
    """Counts of unassigned pieces, with lookup tables indexed by total length.

    ``counts`` covers single lengths. ``_pairs`` and ``_triples`` count the ways two and three
    available lengths add up to each total, so ruling out a gap takes only three lookups.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._present = np.sign(self.counts)
        self._pairs = np.convolve(self._present, self._present)
        self._triples = np.convolve(self._pairs, self._present)

    def consume(self, length: int, n_pieces: int) -> None:
        """Remove pieces of ``length``, dropping it from the sum tables once none remain."""
        self.counts[length] -= n_pieces
        if self.counts[length] == 0:
            self._present[length] = 0
            self._pairs[length : length + self._capacity + 1] -= 2 * self._present
            self._pairs[2 * length] -= 1
            self._triples[length : length + 2 * self._capacity + 1] -= 3 * self._pairs
            self._triples[2 * length : 2 * length + self._capacity + 1] -= (
                3 * self._present
            )
            self._triples[3 * length] -= 1

    def longest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self._present[: limit + 1]).max(initial=0))

    def complete(self, first_length: int) -> Counter | None:
        """Return available lengths, including ``first_length``, that fill a sequence exactly.

        If the gap cannot be filled with up to three pieces, add the longest piece that fits and
        retry. Return None if no exact fit is found.
        """
        selected = Counter([first_length])
        gap = self._capacity - first_length
        while gap:
            for complement in self._complements(gap):
                lengths = selected + Counter(complement)
                if all(self.counts[n] >= copies for n, copies in lengths.items()):
                    return lengths
            next_length = self.longest(gap)
            while next_length and self.counts[next_length] <= selected[next_length]:
                next_length = self.longest(next_length - 1)
            if not next_length:
                return None
            selected[next_length] += 1
            gap -= next_length
        return selected

    def _complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of up to three lengths that sum to ``gap``.

        Fewer, more evenly sized pieces come first, which saves short pieces for small gaps.
        """
        if self._present[gap]:
            yield (gap,)
        yield from self._pairs_of(gap, 1)
        if not self._triples[gap]:
            return
        shortest = np.arange(gap // 3, 0, -1)
        for length in shortest[
            self._present[shortest] * self._pairs[gap - shortest] > 0
        ].tolist():
            yield from (
                (length, *pair) for pair in self._pairs_of(gap - length, length)
            )

    def _pairs_of(self, total: int, min_length: int) -> Iterator[tuple[int, int]]:
        if self._pairs[total]:
            shorter = np.arange(total // 2, min_length - 1, -1)
            for n in shorter[
                self._present[shorter] * self._present[total - shorter] > 0
            ].tolist():
                yield n, total - n


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack with best-fit decreasing, filling sequences that share a pattern in bulk."""
    by_gap = [(capacity, PackingPattern(Counter(), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_idx = bisect.bisect_left(by_gap, length, key=lambda entry: entry[0])
            gap, (lengths, n_sequences) = by_gap.pop(best_idx)
            copies = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // copies)
            remaining -= n_filled * copies
            for entry in (
                (
                    gap - copies * length,
                    PackingPattern(lengths + Counter({length: copies}), n_filled),
                ),
                (gap, PackingPattern(lengths, n_sequences - n_filled)),
            ):
                if entry[1].sequences:
                    bisect.insort(by_gap, entry, key=lambda entry: entry[0])
    return [pattern for _, pattern in by_gap if pattern.lengths]


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, mapping a rank range to sequences and offsets."""
    next_rank, sequence_id = defaultdict(lambda: 1), 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, copies in sorted(lengths.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += copies * n_sequences
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += n_sequences
