"""Repetition quality filters based on the fraction of text in duplicate word n-grams and lines."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    span_coverage_mask,
    expand_groups,
    group_sums,
    mix64,
    run_start_mask,
)
from skygauge.llm.corpus import make_text_udf

# Maximum fraction of word characters that may repeat an earlier n-gram, keyed by n-gram size.
NGRAM_LIMITS = {3: 0.50, 4: 0.40, 5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
REPEAT_WINDOW = 8

_SYMBOL_TABLE = bytes(byte in b"#*$%&|<>" for byte in range(256))
_NON_NEWLINE_TABLE = bytes(byte != ord("\n") for byte in range(256))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repetition_report(
    docs: DataFrame,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = 0.2,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Compute repetition metrics and a ``kept`` flag for each text, without a shuffle.

    Words are split on ASCII whitespace. The output columns after ``doc_id`` are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any repeated 8-word window, including its first occurrence;
    - ``dup_line_share`` and ``dup_<n>gram_share``: the fraction of word characters in a line or
      n-gram that occurred earlier in the text, counting each character once;
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` repeated;
    - ``kept``: not ``base_failed``, and no fraction exceeds its limit.

    Return one row per input row, regardless of id. Null and empty texts score 0 on every metric and
    fail the length check. Long texts are not truncated. A fraction equal to its limit passes.
    """
    limits = {"dup_line_share": line_limit}
    limits |= {f"dup_{n}gram_share": limit for n, limit in sorted(ngram_limits.items())}
    schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), *(f"{n} double" for n in limits)]
    )
    ngram_sizes = set(ngram_limits)
    metrics_udf = make_text_udf(lambda texts: _measure(texts, ngram_sizes), schema)

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passed = ~base_failed
    for name, limit in limits.items():
        passed &= F.col(name) <= limit
    metrics = docs.select("doc_id", metrics_udf("text").alias("measures"))
    return metrics.select("doc_id", "measures.*").select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        *limits,
    )


def _measure(texts: pa.Array, ngram_sizes: set[int]) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.strings()).to_numpy()
    word_chars = group_sums(word_lengths, words.offsets)

    def char_fraction(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        covered_chars = group_sums(
            word_lengths * span_coverage_mask(starts, ends, len(word_lengths)),
            words.offsets,
        )
        return covered_chars / np.maximum(word_chars, 1)

    symbol_positions = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(_SYMBOL_TABLE), bool)
    )
    line_starts, line_ends = _find_duplicate_lines(texts, words)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.byte_offsets)),
        "n_dup_lines": np.diff(np.searchsorted(line_starts, words.offsets)),
        "dup_line_share": char_fraction(line_starts, line_ends),
    }
    for n, starts, seen_before in _find_repeated_ngrams(
        words, max(ngram_sizes | {REPEAT_WINDOW})
    ):
        if n in ngram_sizes:
            metrics[f"dup_{n}gram_share"] = char_fraction(
                starts[seen_before], starts[seen_before] + n
            )
        if n == REPEAT_WINDOW:
            is_covered = span_coverage_mask(starts, starts + n, len(word_lengths))
            metrics["n_repeat_words"] = group_sums(is_covered, words.offsets)
    return metrics


def _duplicate_masks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of repeated hashes, and occurrences after the first."""
    order = np.argsort(hashes)
    run_starts = np.flatnonzero(run_start_mask(hashes[order]))
    run_lengths = np.diff(np.append(run_starts, len(hashes)))
    is_repeated = np.empty(len(hashes), bool)
    seen_before = np.ones(len(hashes), bool)
    is_repeated[order] = np.repeat(run_lengths > 1, run_lengths)
    seen_before[np.minimum.reduceat(order, run_starts)] = False
    return is_repeated, seen_before


def _find_repeated_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the start indices of n-grams repeated within a text, and a seen-before mask.

    A repeated n-gram must have a repeated prefix, so only repeated rolling hashes are extended.
    """
    word_hashes = words.hashes()
    text_idx, _ = expand_groups(words.counts)
    text_end = words.offsets[1:][text_idx]
    starts = np.arange(len(word_hashes))
    ngram_hashes = mix64(text_idx.astype(np.uint64))
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_end[starts]
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * GOLDEN_RATIO_64 + word_hashes[starts + n - 1]
        )
        is_repeated, seen_before = _duplicate_masks(ngram_hashes)
        starts = starts[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]
        yield n, starts, seen_before[is_repeated]


def _find_duplicate_lines(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word spans of lines that duplicate an earlier line in the same text."""
    lines = Words.of(texts, _NON_NEWLINE_TABLE)
    text_idx, _ = expand_groups(lines.counts)
    _, seen_before = _duplicate_masks(
        lines.hashes() + mix64(text_idx.astype(np.uint64))
    )
    starts = np.searchsorted(words.starts, lines.starts[seen_before])
    ends = np.searchsorted(words.starts, lines.ends[seen_before])
    return starts[ends > starts], ends[ends > starts]
