"""Corpus-level word and character n-gram counts, with top-k selection."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.llm.arrays import Words, expand_groups, counts_to_offsets
from skygauge.llm.corpus import flat_map_texts

# Larger slices better amortize the work done per distinct word.
WORD_SLICE_BYTES = 3 << 20

_LETTER_CANDIDATE_TABLE = bytes(
    byte >= 0x80 or bytes([byte]).isalpha() for byte in range(256)
)


class Tokens(NamedTuple):
    """Concatenated words of a batch of texts, dictionary-encoded as ``ids`` into ``distinct``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def counts_by(
        self, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count words by group, given a group id per text; return group ids, word ids and counts."""
        vocab_size = max(len(self.distinct), 1)
        keys = (
            np.repeat(group_ids.astype(np.int64) * vocab_size, np.diff(self.offsets))
            + self.ids
        )
        keys, counts = np.unique(keys, return_counts=True)
        return keys // vocab_size, keys % vocab_size, counts


def blank_tokens(texts: pa.Array) -> Tokens:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    words = Words.of(pc.ascii_lower(texts))
    encoded = words.strings().dictionary_encode()
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), words.offsets)


def letter_tokens(texts: pa.Array) -> Tokens:
    """Tokenize into lowercase runs of Unicode letters and combining marks."""
    candidates = Words.of(texts, _LETTER_CANDIDATE_TABLE)
    encoded = candidates.strings().dictionary_encode()
    segments = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+")
    is_word = pc.not_equal(segments.values, "").to_numpy(zero_copy_only=False)
    words = segments.values.filter(is_word).dictionary_encode()
    word_offsets = counts_to_offsets(is_word)[segments.offsets.to_numpy()]

    candidate_ids = encoded.indices.to_numpy()
    counts = np.diff(word_offsets)[candidate_ids]
    parent_idx, position = expand_groups(counts)
    ids = words.indices.to_numpy()[word_offsets[candidate_ids][parent_idx] + position]
    return Tokens(words.dictionary, ids, counts_to_offsets(counts)[candidates.offsets])


def word_counts(
    df: DataFrame, tokenize: Callable[[pa.Array], Tokens], by: str | None = None
) -> DataFrame:
    """Return the count ``n`` of each ``word``, optionally grouped ``by`` a non-null string column."""

    def count_words(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        groups = batch["group"].dictionary_encode()
        tokens = tokenize(texts)
        group_ids, word_ids, n = tokens.counts_by(groups.indices.to_numpy())
        return {
            "group": groups.dictionary.take(group_ids),
            "word": tokens.distinct.take(word_ids),
            "n": n,
        }

    keyed_df = df.select((F.col(by) if by else F.lit("")).alias("group"), "text")
    partial_counts = flat_map_texts(
        keyed_df, count_words, "group string, word string, n long", WORD_SLICE_BYTES
    )
    keys = [F.col("group").alias(by)] if by else []
    return partial_counts.groupBy(*keys, "word").agg(F.sum("n").alias("n"))


def character_ngram_counts(words: DataFrame, max_length: int, *by: str) -> DataFrame:
    """Count character n-grams (``gram``, ``n``) of up to ``max_length`` in space-padded words."""
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    sliding_windows = F.regexp_extract_all(
        padded, F.lit(f"(?=(.{{1,{max_length}}}))."), 1
    )
    windows = words.select(*by, F.explode(sliding_windows).alias("window"), "n")
    windows = windows.groupBy(*by, "window").agg(F.sum("n").alias("n"))
    prefixes = windows.withColumn(
        "size", F.explode(F.sequence(F.lit(1), F.length("window")))
    )
    return prefixes.groupBy(*by, F.left("window", "size").alias("gram")).agg(
        F.sum("n").alias("n")
    )


def top_k_rows(df: DataFrame, score_col: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``score_col``; keep or drop ties together.

    The cutoff comes from a histogram of the scores, which avoids sorting the rows themselves.
    """
    histogram = (
        df.groupBy(score_col).count().orderBy(F.desc(score_col)).limit(limit).toArrow()
    )
    n_top_bins = int(
        np.searchsorted(np.cumsum(histogram["count"].to_numpy()), limit, "right")
    )
    if not n_top_bins:
        return df.limit(0)
    return df.filter(F.col(score_col) >= histogram[score_col][n_top_bins - 1].as_py())
