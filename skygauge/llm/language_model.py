"""Scores texts with a hidden Markov language model trained on the full corpus by Baum-Welch.

Each sufficiently frequent word has a dedicated symbol, with no cap on their number. Rarer words
share one symbol per word class, and a word's probability within its class comes from exact corpus
counts. Only the counts of the most frequent words (the head) are broadcast. The rest (the tail)
are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.llm.arrays import (
    buffers,
    expand_groups,
    from_buffers,
    group_sums,
    to_list_array,
    mix64,
    string_hashes,
)
from skygauge.llm.corpus import flat_map_texts, hash_sample, make_text_udf
from skygauge.llm.hidden_markov import END_SYMBOL, HiddenMarkovModel
from skygauge.llm.vocabulary import (
    WORD_SLICE_BYTES,
    Tokens,
    blank_tokens,
    top_k_rows,
    word_counts,
)
from skygauge.session import materialize_to_parquet

SMOOTHING = 0.5
SEGMENT_TOKENS = 128

_SYMBOL_DTYPE = np.dtype("<u4")
_SEGMENTS_PER_BATCH = 512
_BLOCK_ROWS = 1024
# A count matrix takes 8 bytes per cell, so at this ratio a task shuffles one byte per token.
_TOKENS_PER_CELL = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Every word seen at least ``min_count`` times (by default, once per state) gets a dedicated
    symbol, so the emission matrix grows with the corpus. Set ``own_symbols`` for a fixed-size model
    instead. Counts are broadcast for those words or the top ``head_words``, whichever is more; this
    does not affect any word's count.

    The randomly initialised model is first trained for ``warm_up_rounds`` on a hash sample of
    ``warm_up_segments`` segments. The sample is small, so only the top ``warm_up_words`` are
    modelled individually and the rest are initialised from their class. Each of the ``passes`` then
    re-estimates every symbol from all training tokens.
    """

    n_states: int = 16
    own_symbols: int | None = None
    word_classes: int = 2048
    head_words: int = 400_000
    warm_up_segments: int = 1024
    warm_up_rounds: int = 30
    passes: int = 2
    seed: int = 0
    min_count: int = 16
    warm_up_words: int = 4096


@dataclass(frozen=True)
class _Alphabet:
    """Word-to-symbol mapping with head word hashes, counts and classes, most frequent first."""

    hashes: pd.Index
    counts: np.ndarray
    classes: np.ndarray
    own_symbols: int
    word_classes: int

    @property
    def size(self) -> int:
        """The number of symbols: end-of-text, then the frequent words, then the word classes."""
        return 1 + self.own_symbols + self.word_classes

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words outside the head."""
        rank = self.hashes.get_indexer(string_hashes(words))
        class_idx = self.own_symbols + _word_classes(words, self.word_classes)
        symbols = 1 + np.where((rank >= 0) & (rank < self.own_symbols), rank, class_idx)
        return symbols.astype(_SYMBOL_DTYPE), np.append(self.counts, 0)[rank]

    def pooled(self, n_words: int) -> np.ndarray:
        """Map symbols to a reduced alphabet with dedicated symbols for only the top ``n_words``."""
        n_top = min(n_words, self.own_symbols)
        classes = np.append(
            self.classes[n_top : self.own_symbols], np.arange(self.word_classes)
        )
        return np.append(np.arange(1 + n_top), 1 + n_top + classes)


def _word_classes(words: pa.Array, n_classes: int) -> np.ndarray:
    """Assign each word a class by hashing its first two and last two bytes."""
    data, offsets = buffers(words)
    first, last = offsets[:-1], offsets[1:] - 1
    affix_key = np.zeros(len(words), np.uint64)
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        affix_key = affix_key << 8 | data[position]
    return (mix64(affix_key) % n_classes).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A hidden Markov model and the token counts of its training corpus."""

    chain: HiddenMarkovModel
    alphabet: _Alphabet
    symbol_mass: np.ndarray
    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on all texts, including duplicate rows. Null texts are treated as empty.

        Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token.
        With no input texts, the model reduces to its smoothing prior.
        """
        counts = materialize_to_parquet(word_counts(docs, blank_tokens))
        n_texts = docs.count()
        n_words, n_distinct = counts.agg(F.sum("n"), F.count("*")).first()
        alphabet = _build_alphabet(counts, config)
        mass = _smoothed_symbol_counts(counts, alphabet, n_texts)
        n_tokens = (n_words or 0) + n_texts
        n_types = n_distinct + (n_texts > 0)
        segments = materialize_to_parquet(_encode_segments(docs, alphabet))
        segments = _limit_partitions(
            segments, n_tokens, alphabet.size * config.n_states
        )
        hmm = _baum_welch(segments, alphabet, mass / mass.sum(), config)
        return cls(hmm, alphabet, mass, counts, n_texts, n_tokens, n_types)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of each row's full text as ``score``, regardless of its id.

        ``n_known`` is how many of its ``n_tokens`` occur among the ``train_tokens``. ``base_score``
        is the log10 probability under a unigram model of those tokens with add-0.5 smoothing. A
        null or empty text consists of just the end token.
        """
        scored = materialize_to_parquet(self._score_head(docs))
        tail = scored.select("row", F.inline(F.arrays_zip("words", "times")))
        tail = tail.join(
            self.counts.hint("merge"), F.col("words") == F.col("word")
        ).groupBy("row")
        # Head scoring treated tail words as unseen, so correct it with their actual counts.
        tail = tail.agg(
            F.sum("times").alias("tail_known"),
            F.sum(F.col("times") * F.log10(F.col("n") / SMOOTHING + 1)).alias("gain"),
        )
        tail_gain = F.coalesce("gain", F.lit(0.0))
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_types + 1))
        return scored.join(tail.hint("merge"), "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
            F.lit(self.n_tokens).cast("long").alias("train_tokens"),
            (F.col("log_counts") + tail_gain - F.col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (F.col("chain") + F.col("within_classes") + tail_gain).alias("score"),
        )

    def _score_head(self, docs: DataFrame) -> DataFrame:
        alphabet = self.alphabet
        hmm = self.chain
        mass = self.symbol_mass
        n_texts = self.n_texts

        def encode(texts: pa.Array) -> dict:
            tokens = blank_tokens(texts)
            symbols, counts = alphabet.look_up(tokens.distinct)
            smoothed = counts + SMOOTHING

            def sum_per_text(word_values: np.ndarray, dtype=np.float64) -> np.ndarray:
                return group_sums(word_values[tokens.ids], tokens.offsets, dtype)

            text_idx, word_idx, term_counts = tokens.counts_by(np.arange(len(texts)))
            in_tail = counts[word_idx] == 0
            tail_offsets = np.searchsorted(text_idx[in_tail], np.arange(len(texts) + 1))
            return {
                "n_tokens": np.diff(tokens.offsets) + 1,
                "n_known": sum_per_text(counts > 0, np.int64) + (n_texts > 0),
                "log_counts": sum_per_text(np.log10(smoothed))
                + math.log10(n_texts + SMOOTHING),
                "within_classes": sum_per_text(np.log10(smoothed / mass[symbols])),
                "words": to_list_array(
                    tail_offsets, tokens.distinct.take(word_idx[in_tail])
                ),
                "times": to_list_array(tail_offsets, term_counts[in_tail]),
                "symbols": _pack_symbols(*_append_end_symbols(tokens, symbols)),
            }

        def score_sequences(packed: pa.Array) -> pa.Array:
            return pa.array(hmm.log10_likelihoods(*_unpack_symbols(packed)))

        schema = (
            "n_tokens long, n_known long, log_counts double, within_classes double,"
            " words array<string>, times array<int>, symbols binary"
        )
        encoded = docs.select(
            "doc_id", make_text_udf(encode, schema, WORD_SLICE_BYTES)("text")
        )
        encoded = encoded.toDF("doc_id", "encoded").select("doc_id", "encoded.*")
        hmm_score = F.arrow_udf(score_sequences, "double")("symbols")
        new_cols = {"chain": hmm_score, "row": F.monotonically_increasing_id()}
        return encoded.withColumns(new_cols).drop("symbols")


def _build_alphabet(counts: DataFrame, config: TrainingConfig) -> _Alphabet:
    def hash_words(batch: pa.RecordBatch, words: pa.Array) -> dict:
        classes = _word_classes(words, config.word_classes)
        return {
            "hash": string_hashes(words).view(np.int64),
            "n": batch["n"],
            "class": classes,
        }

    vocab_size = config.own_symbols
    if vocab_size is None:
        vocab_size = counts.where(F.col("n") >= config.min_count).count()
    head = top_k_rows(
        counts, "n", max(vocab_size, config.head_words)
    ).withColumnRenamed("word", "text")
    table = flat_map_texts(head, hash_words, "hash long, n long, class int").toArrow()
    table = table.sort_by([("n", "descending"), ("hash", "ascending")])
    hashes = pd.Index(table["hash"].to_numpy().view(np.uint64))
    n_word_symbols = min(vocab_size, len(table))
    head_counts = table["n"].to_numpy()
    classes = table["class"].to_numpy()
    return _Alphabet(hashes, head_counts, classes, n_word_symbols, config.word_classes)


def _smoothed_symbol_counts(
    counts: DataFrame, alphabet: _Alphabet, n_texts: int
) -> np.ndarray:
    """Sum smoothed word counts by symbol, reserving mass for one unseen word per class."""

    def sum_counts(batch: pa.RecordBatch, words: pa.Array) -> dict:
        symbols, _ = alphabet.look_up(words)
        mass = np.bincount(symbols, batch["n"].to_numpy() + SMOOTHING)
        return {"symbol": np.flatnonzero(mass), "mass": mass[mass > 0]}

    words = counts.withColumnRenamed("word", "text")
    sums = (
        flat_map_texts(words, sum_counts, "symbol long, mass double")
        .groupBy("symbol")
        .sum("mass")
    )
    mass = np.where(np.arange(alphabet.size) > alphabet.own_symbols, SMOOTHING, 0.0)
    mass[END_SYMBOL] = n_texts + SMOOTHING
    for symbol, observed_mass in sums.collect():
        mass[symbol] += observed_mass
    return mass


def _append_end_symbols(
    tokens: Tokens, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    terminated = np.insert(symbols[tokens.ids], tokens.offsets[1:], END_SYMBOL)
    return terminated, tokens.offsets + np.arange(len(tokens.offsets))


def _pack_symbols(symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_buffers(
        symbols.view(np.uint8), offsets * _SYMBOL_DTYPE.itemsize, pa.large_binary()
    )


def _unpack_symbols(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = buffers(packed.cast(pa.large_binary()))
    return data.view(_SYMBOL_DTYPE), offsets // _SYMBOL_DTYPE.itemsize


def _encode_segments(docs: DataFrame, alphabet: _Alphabet) -> DataFrame:
    """Encode texts as symbols and split them into segments to bound E-step memory use."""

    def segment_texts(_: pa.RecordBatch, texts: pa.Array) -> dict:
        tokens = blank_tokens(texts)
        symbols, offsets = _append_end_symbols(
            tokens, alphabet.look_up(tokens.distinct)[0]
        )
        text_idx, segment_idx = expand_groups(-(-np.diff(offsets) // SEGMENT_TOKENS))
        segment_offsets = np.append(
            offsets[text_idx] + segment_idx * SEGMENT_TOKENS, len(symbols)
        )
        return {
            "opens_text": segment_idx == 0,
            "symbols": _pack_symbols(symbols, segment_offsets),
        }

    schema = "opens_text boolean, symbols binary"
    return flat_map_texts(docs.select("text"), segment_texts, schema, WORD_SLICE_BYTES)


def _limit_partitions(segments: DataFrame, n_tokens: int, n_cells: int) -> DataFrame:
    """Coalesce so partition size scales with the count matrix, which each task shuffles in full."""
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    return segments.coalesce(max(parallelism, n_tokens // (_TOKENS_PER_CELL * n_cells)))


def _zero_counts(hmm: HiddenMarkovModel) -> np.ndarray:
    n_symbols, n_states = hmm.emissions.shape
    return np.zeros((n_states + n_symbols, n_states))


def _expected_counts(
    hmm: HiddenMarkovModel, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    counts = _zero_counts(hmm)
    states = np.arange(len(hmm.transitions))
    for batch in batches:
        for row in range(0, len(batch), _SEGMENTS_PER_BATCH):
            chunk = batch.slice(row, _SEGMENTS_PER_BATCH)
            is_text_start = chunk["opens_text"].to_numpy(zero_copy_only=False)
            # Use only this chunk's symbols so the cost does not grow with the vocabulary.
            symbols, offsets = _unpack_symbols(chunk["symbols"])
            symbols, unique_symbols = pd.factorize(symbols)
            chunk_hmm = hmm._replace(emissions=hmm.emissions[unique_symbols])
            rows = np.append(states, len(states) + unique_symbols)
            counts[rows] += chunk_hmm.expected_counts(symbols, offsets, is_text_start)
    return counts


def _warm_start(
    segments: DataFrame,
    alphabet: _Alphabet,
    unigram: np.ndarray,
    config: TrainingConfig,
) -> HiddenMarkovModel:
    symbol_map = alphabet.pooled(config.warm_up_words).astype(_SYMBOL_DTYPE)
    pooled = np.bincount(symbol_map, unigram)

    def remap_symbols(batch: pa.RecordBatch) -> pa.RecordBatch:
        symbols, offsets = _unpack_symbols(batch["symbols"])
        return batch.select(["opens_text"]).append_column(
            "symbols", _pack_symbols(symbol_map[symbols], offsets)
        )

    sample = hash_sample(
        segments, config.warm_up_segments, "symbols", "opens_text"
    ).toArrow()
    batches = [remap_symbols(batch) for batch in sample.to_batches() if len(batch)]
    hmm = HiddenMarkovModel.initial(pooled, config.n_states, config.seed)
    for _ in range(config.warm_up_rounds):
        hmm = hmm.from_counts(_expected_counts(hmm, batches), pooled)
    return hmm._replace(
        emissions=hmm.emissions[symbol_map] * (unigram / pooled[symbol_map])[:, None]
    )


def _baum_welch(
    segments: DataFrame,
    alphabet: _Alphabet,
    unigram: np.ndarray,
    config: TrainingConfig,
) -> HiddenMarkovModel:
    hmm = _warm_start(segments, alphabet, unigram, config)
    for _ in range(config.passes):
        hmm = hmm.from_counts(corpus_expectations(segments, hmm), unigram)
    return hmm


def corpus_expectations(segments: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Compute one expected-count matrix per partition, then sum the matrices block by block."""

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _expected_counts(hmm, batches)
        for row in range(0, len(counts), _BLOCK_ROWS):
            if (block := counts[row : row + _BLOCK_ROWS]).any():
                yield pa.record_batch({"row": [row], "counts": [block.tobytes()]})

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for row, block in _blocks(batches):
            sums[row] = sums.get(row, 0) + block
        for row, block in sums.items():
            yield pa.record_batch({"row": [row], "counts": [block.tobytes()]})

    schema = "row long, counts binary"
    sums = (
        segments.mapInArrow(emit_blocks, schema)
        .repartition("row")
        .mapInArrow(sum_blocks, schema)
    )
    total = _zero_counts(hmm)
    for row, block in _blocks(sums.toArrow().to_batches()):
        total[row : row + _BLOCK_ROWS] += block.reshape(-1, total.shape[1])
    return total


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row, counts in zip(batch["row"].to_pylist(), batch["counts"]):
            yield row, np.frombuffer(counts.as_buffer())
