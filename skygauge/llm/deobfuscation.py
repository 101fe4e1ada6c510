"""Restores words obfuscated with homoglyphs, letter spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each character in an ambiguous span has a few candidate
decodings, and Viterbi search finds the path through that lattice that minimizes the combined
channel and character language model cost.

A span is ambiguous if it has homoglyphs or separators within a word, elongated letters, a doubled
letter in an out-of-vocabulary word, or three or more single letters on a line with any separators
between them. Other text is not decoded, so ordinary words are neither merged nor shortened.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.llm.arrays import span_coverage_mask, counts_to_offsets, span_hashes
from skygauge.llm.vocabulary import (
    character_ngram_counts,
    top_k_rows,
    letter_tokens,
    word_counts,
)
from skygauge.session import materialize

# Maps each digit or symbol to the letters it commonly replaces.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters inserted into a word to break it up.
SEPARATOR_CHARS = ".-_*~"

# Channel costs, as negative natural logarithms.
HOMOGLYPH_COST = 1.0
REPEAT_COST = 0.3
SPACING_COST = 1.0
SYMBOL_IN_WORD_COST = 6.0

CONTEXT_LENGTH = 3
_BACKOFF_WEIGHT = 2.0
_SPAN_CACHE_SIZE = 100_000
_LETTER, _LOOKALIKE, _WEDGE, _NEWLINE = 1, 2, 3, 4


class Deobfuscator:
    """A Viterbi decoder for obfuscated text, backed by a character 4-gram language model."""

    def __init__(
        self, ngram_counts: Mapping[str, int], known_words: Iterable[str] = ()
    ):
        codes = _code_points("\n".join(["", *known_words, ""]))
        word_spans = _find_runs(np.strings.isalpha(codes.view("U1")))
        self._familiar = pd.Index(np.unique(_word_hashes(codes, *word_spans)))
        self._counts = dict(ngram_counts)
        # Spaces were counted at both ends of each word, but act as context or target only once.
        self._counts[" "] = self._counts.get(" ", 0) // 2
        self._counts[""] = sum(
            n for ngram, n in self._counts.items() if len(ngram) == 1
        )
        self._restored: dict[tuple[str, str, str], str] = {}
        self._kinds: np.ndarray | None = None

    @classmethod
    def fit(cls, docs: DataFrame, max_ngrams: int = 200_000) -> "Deobfuscator":
        """Fit on the words in ``docs``, keeping the top ``max_ngrams`` and backing off for others.

        A word must occur more than once to enter the vocabulary, so a one-off obfuscation in the
        training data is not accepted as a real word.
        """
        words = materialize(word_counts(docs, letter_tokens))
        ngrams = materialize(character_ngram_counts(words, CONTEXT_LENGTH + 1))
        double_letter_words = words.where(
            (F.col("n") > 1) & F.col("word").rlike(r"(.)\1")
        ).toArrow()
        return cls(
            dict(top_k_rows(ngrams, "n", max_ngrams).collect()),
            double_letter_words["word"].to_pylist(),
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each non-null text, in lowercase."""
        normalized = pc.utf8_lower(texts).to_pylist()
        padding = "\n" * (2 * CONTEXT_LENGTH)
        joined = padding.join(["", *normalized, ""])
        codes = _code_points(joined)
        offsets = counts_to_offsets(
            [len(text) + len(padding) for text in normalized]
        ) + len(padding)
        spans = _find_ambiguous_spans(codes, self._kind_table()[codes], self._familiar)
        text_indices = np.searchsorted(offsets, spans[:, 1], "right") - 1

        edits_by_text: dict[int, list] = {}
        for text_idx, (left, start, end, right) in zip(
            text_indices.tolist(), spans.tolist()
        ):
            observed = joined[left:start], joined[start:end], joined[end:right]
            if (decoded := self._restored.get(observed)) is None:
                decoded = self.decode(*observed)
                if len(self._restored) < _SPAN_CACHE_SIZE and end - start <= 32:
                    self._restored[observed] = decoded
            if decoded != observed[1]:
                edits_by_text.setdefault(text_idx, []).append((start, end, decoded))
        for text_idx, edits in edits_by_text.items():
            parts, position = [], offsets[text_idx]
            for start, end, decoded in edits:
                parts += joined[position:start], decoded
                position = end
            normalized[text_idx] = (
                "".join(parts) + joined[position : offsets[text_idx + 1] - len(padding)]
            )
        return pa.array(normalized, pa.large_string())

    def decode(self, left_context: str, span: str, right_context: str) -> str:
        """Return the lowest-cost decoding of ``span``, given the adjacent letters on each side."""
        if not (left_context or right_context or any(map(str.isalpha, span))):
            return span
        # Map each history to its best path's cost and the path itself, stored as a linked list.
        paths = {(" " + left_context)[-CONTEXT_LENGTH:]: (0.0, None)}
        for position in range(len(span)):
            candidates = list(_candidate_decodings(span, position, right_context))
            next_paths = {}
            for history, (path_cost, path) in paths.items():
                for candidate, channel_cost in candidates:
                    next_history, cost = self._extend(history, candidate)
                    cost += path_cost + channel_cost
                    if (
                        next_history not in next_paths
                        or cost < next_paths[next_history][0]
                    ):
                        next_paths[next_history] = cost, (path, candidate)
            paths = next_paths
        suffix = (right_context + " ")[:CONTEXT_LENGTH]
        best_history = min(
            paths,
            key=lambda history: paths[history][0] + self._extend(history, suffix)[1],
        )
        path, backtrace = paths[best_history][1], []
        while path:
            path, candidate = path
            backtrace.append(candidate)
        return "".join(reversed(backtrace))

    def _extend(self, history: str, text: str) -> tuple[str, float]:
        """Return the history after ``text`` and its cost. A non-letter run is one word boundary."""
        cost = 0.0
        for char in text:
            if char.isalpha():
                cost -= math.log(self._probability(history, char))
                history = (history + char)[-CONTEXT_LENGTH:]
            elif history != " ":
                cost -= math.log(self._probability(history, " "))
                history = " "
        return history, cost

    def _probability(self, history: str, char: str) -> float:
        probability = 1 / 64
        for start in range(len(history), -1, -1):
            smoothed_count = (
                self._counts.get(history[start:] + char, 0)
                + _BACKOFF_WEIGHT * probability
            )
            probability = smoothed_count / (
                self._counts.get(history[start:], 0) + _BACKOFF_WEIGHT
            )
        return probability

    def _kind_table(self) -> np.ndarray:
        if self._kinds is None:
            all_chars = np.arange(0x110000, dtype=np.uint32).view("U1")
            self._kinds = np.strings.isalpha(all_chars) * np.uint8(_LETTER)
            for chars, char_class in (
                (HOMOGLYPHS, _LOOKALIKE),
                (SEPARATOR_CHARS, _WEDGE),
                ("\n", _NEWLINE),
            ):
                self._kinds[list(map(ord, chars))] = char_class
        return self._kinds


def _candidate_decodings(
    span: str, position: int, right_context: str
) -> Iterator[tuple[str, float]]:
    """Yield each candidate decoding of the character at ``position`` with its channel cost."""
    char = span[position]
    if is_repeat := position > 0 and span[position - 1] == char:
        yield "", REPEAT_COST
    if char in HOMOGLYPHS:
        ends_word = not (span[position + 1 : position + 2] or right_context).isalpha()
        yield char, (
            0.0 if is_repeat or (char == "!" and ends_word) else SYMBOL_IN_WORD_COST
        )
        yield from ((letter, HOMOGLYPH_COST) for letter in HOMOGLYPHS[char])
    else:
        yield char, 0.0
        if not char.isalpha():
            yield "", SPACING_COST


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end indices of runs of True. ``mask`` must start and end with False."""
    return (np.flatnonzero(mask[1:] != mask[:-1]) + 1).reshape(-1, 2).T


def _word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(
        codes.view(np.uint8), starts * codes.itemsize, ends * codes.itemsize
    )


def _filter_to_oov_words(
    positions: np.ndarray,
    codes: np.ndarray,
    is_letter: np.ndarray,
    vocab_hashes: pd.Index,
) -> np.ndarray:
    starts, ends = _find_runs(is_letter)
    word_idx, inverse = np.unique(
        np.searchsorted(starts, positions, "right") - 1, return_inverse=True
    )
    is_oov = (
        vocab_hashes.get_indexer(_word_hashes(codes, starts[word_idx], ends[word_idx]))
        < 0
    )
    return positions[is_oov[inverse]]


def _letter_spacing_mask(
    is_separator: np.ndarray, is_isolated: np.ndarray
) -> np.ndarray:
    """Return a mask of the separator runs that link three or more isolated glyphs."""
    starts, ends = _find_runs(is_separator)
    is_gap = is_isolated[starts - 1] & is_isolated[ends]
    starts, ends = starts[is_gap], ends[is_gap]
    is_linked = np.isin(starts, ends + 1) | np.isin(ends + 1, starts)
    return span_coverage_mask(starts[is_linked], ends[is_linked], len(is_separator))


def _find_ambiguous_spans(
    codes: np.ndarray, char_classes: np.ndarray, vocab_hashes: pd.Index
) -> np.ndarray:
    """Return a (left, start, end, right) row for each ambiguous span and its letter context.

    The text must be padded with newlines at both ends.
    """

    def adjacent_to(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) | np.roll(mask, -1)

    def surrounded_by(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & np.roll(mask, -1)

    is_letter = char_classes == _LETTER
    is_homoglyph = char_classes == _LOOKALIKE
    is_glyph = is_letter | is_homoglyph
    is_repeat = is_letter & (codes == np.roll(codes, 1))
    is_elongated = is_repeat & (
        adjacent_to(is_repeat) | np.roll(is_repeat, 2) | np.roll(is_repeat, -2)
    )
    is_elongated[
        _filter_to_oov_words(np.flatnonzero(is_repeat), codes, is_letter, vocab_hashes)
    ] = True
    is_spacing = _letter_spacing_mask(
        ~is_glyph & (char_classes != _NEWLINE), is_glyph & ~adjacent_to(is_glyph)
    )
    is_inner_separator = (char_classes == _WEDGE) & surrounded_by(is_glyph)
    is_ambiguous = (
        is_elongated | np.roll(is_elongated, -1) | is_spacing | is_inner_separator
    )
    is_ambiguous |= is_homoglyph & adjacent_to(
        is_glyph | is_spacing | is_inner_separator
    )

    starts, ends = _find_runs(is_ambiguous)
    context_starts = starts.copy()
    context_ends = ends.copy()
    for _ in range(CONTEXT_LENGTH):
        context_starts -= is_letter[context_starts - 1]
        context_ends += is_letter[context_ends]
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > context_ends[:-1]
    is_last = np.roll(is_first, -1)
    return np.column_stack(
        [
            context_starts[is_first],
            starts[is_first],
            ends[is_last],
            context_ends[is_last],
        ]
    )
