"""Word-based language identification with backoff to progressively shorter character n-grams.

The method is that of Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification" (2016). The count tables grow with the corpus, so only the most frequent
entries (the head) are broadcast. The rest (the tail) are looked up with a join.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygauge.llm.arrays import (
    buffers,
    expand_groups,
    from_buffers,
    group_sums,
    to_list_array,
    counts_to_offsets,
    span_hashes,
    string_hashes,
)
from skygauge.llm.corpus import flat_map_texts, make_text_udf
from skygauge.llm.vocabulary import (
    WORD_SLICE_BYTES,
    character_ngram_counts,
    top_k_rows,
    letter_tokens,
    word_counts,
)
from skygauge.operators.joins import LookupTable
from skygauge.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Longer words always go through the join, which bounds the broadcast size.
MAX_WORD_CHARS = 48
# Relative frequency assumed for a term that is unseen in one language but seen in another.
UNSEEN_FREQUENCY = 1e-8


class _FrequencyTable:
    """Sparse lookup of log frequencies by term and language, relative to the unseen baseline."""

    def __init__(self, entries: pa.Table, languages: list[str]):
        hashes = string_hashes(entries["item"].combine_chunks())
        order = np.argsort(hashes)
        keys, starts = np.unique(hashes[order], return_index=True)
        self._keys = pd.Index(keys)
        self._offsets = np.append(starts, len(hashes))
        self.n_languages = len(languages)
        self._language = pd.Index(languages).get_indexer(entries["lang"].to_pylist())[
            order
        ]
        self._gain = np.log1p(entries["frequency"].to_numpy() / UNSEEN_FREQUENCY)[order]

    def scores(
        self, hashes: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return term scores summed by language and group, and a mask of the known terms."""
        key_idx = self._keys.get_indexer(hashes)
        is_known = key_idx >= 0
        key_idx = key_idx[is_known]
        group_ids = group_ids[is_known]
        match_idx, position = expand_groups(
            self._offsets[key_idx + 1] - self._offsets[key_idx]
        )
        entry_idx = self._offsets[key_idx][match_idx] + position
        flat_idx = self._language[entry_idx] * n_groups + group_ids[match_idx]
        sums = np.bincount(flat_idx, self._gain[entry_idx], self.n_languages * n_groups)
        return sums.reshape(self.n_languages, n_groups), is_known


@dataclass(frozen=True)
class _FrequentTerms:
    """The most frequent words and n-grams, each with its entries in all languages."""

    words: _FrequencyTable
    ngrams: _FrequencyTable
    longest_ngram: int

    def score_texts(self, texts: pa.Array) -> dict:
        """Sum the ``scores`` of each text's head words and list its tail ``words``."""
        tokens = letter_tokens(texts)
        scores, is_known = self._word_scores(tokens.distinct)
        totals = np.array(
            [group_sums(s[tokens.ids], tokens.offsets, np.float64) for s in scores]
        )
        text_idx, word_idx, term_counts = tokens.counts_by(np.arange(len(texts)))
        in_tail = ~is_known[word_idx]
        tail_offsets = np.searchsorted(text_idx[in_tail], np.arange(len(texts) + 1))
        return {
            "has_letter": pc.match_substring_regex(texts, r"\pL"),
            "n_words": np.diff(tokens.offsets),
            "scores": _to_score_vectors(totals),
            "words": to_list_array(
                tail_offsets, tokens.distinct.take(word_idx[in_tail])
            ),
            "times": to_list_array(tail_offsets, term_counts[in_tail]),
        }

    def other_words(self, _: pa.RecordBatch, texts: pa.Array) -> dict:
        """Return the distinct words in ``texts`` that are not in the head."""
        words = letter_tokens(texts).distinct
        return {"item": words.filter(~self._word_scores(words)[1])}

    def back_off(self, words: pa.Array) -> dict:
        """Return the ``size``, count and summed ``scores`` of each word's longest head n-grams.

        ``missing`` lists the word's n-grams of that size or longer that are not in the head.
        """
        space = pa.scalar(" ", words.type)
        separator = pa.scalar("", words.type)
        data, word_offsets = buffers(
            pc.binary_join_element_wise(space, words, space, separator)
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        first_char = np.searchsorted(char_offsets, word_offsets)
        scores = np.zeros((self.ngrams.n_languages, len(words)))
        size, n_known = np.zeros((2, len(words)), np.int64)
        pending, missing = np.arange(len(words)), []
        for n in range(self.longest_ngram, 0, -1):
            word_idx, position = expand_groups(
                np.maximum(np.diff(first_char)[pending] - n + 1, 0)
            )
            start_char = first_char[pending][word_idx] + position
            starts = char_offsets[start_char]
            ends = char_offsets[start_char + n]
            sums, is_known = self.ngrams.scores(
                span_hashes(data, starts, ends), word_idx, len(pending)
            )
            scores[:, pending], size[pending] = sums, n
            n_known[pending] = np.bincount(word_idx[is_known], minlength=len(pending))
            missing.append(np.array([pending[word_idx], starts, ends])[:, ~is_known])
            pending = pending[n_known[pending] == 0]
        spans = np.hstack(missing)
        word_idx, starts, ends = spans[:, np.argsort(spans[0], kind="stable")]
        ngram_idx, position = expand_groups(ends - starts)
        ngrams = from_buffers(
            data[starts[ngram_idx] + position], counts_to_offsets(ends - starts)
        )
        return {
            "size": size,
            "n_known": n_known,
            "scores": _to_score_vectors(scores),
            "missing": to_list_array(
                np.searchsorted(word_idx, np.arange(len(words) + 1)), ngrams
            ),
        }

    def _word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.words.scores(
            string_hashes(words), np.arange(len(words)), len(words)
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Word and n-gram frequencies for ``languages``, sorted by descending training word count."""

    languages: list[str]
    words: DataFrame
    ngrams: DataFrame
    head: _FrequentTerms

    @classmethod
    def fit(
        cls, docs: DataFrame, max_entries: int = 300_000, longest_ngram: int = 5
    ) -> "LanguageIdentifier":
        """Count words and n-grams in all texts with a non-null ``lang``, including duplicate rows.

        ``max_entries`` limits the broadcast part of each table and does not affect the scores.
        """
        labelled = docs.select(F.col("lang").cast("string"), "text").dropna(
            subset="lang"
        )
        words = materialize(word_counts(labelled, letter_tokens, by="lang"))
        ngrams = materialize(character_ngram_counts(words, longest_ngram, "lang"))
        ranking = ngrams.where(F.col("gram") == " ").orderBy(F.desc("n"), "lang")
        languages = [row.lang for row in ranking.limit(MAX_LANGUAGES + 1).collect()]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

        def normalise(counts: DataFrame, item_col: str, kind: Column) -> DataFrame:
            counts = counts.select(
                "lang", F.col(item_col).alias("item"), kind.alias("kind"), "n"
            )
            totals = materialize(
                counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
            )
            return (
                counts.where(F.col("item") != " ")
                .join(F.broadcast(totals), ["lang", "kind"])
                .selectExpr("lang", "item", "n / total AS frequency")
            )

        tables = normalise(words, "word", F.lit(0)), normalise(
            ngrams, "gram", F.length("gram")
        )
        heads = (
            _FrequencyTable(_collect_top_entries(df, max_entries), languages)
            for df in tables
        )
        return cls(languages, *tables, _FrequentTerms(*heads, longest_ngram))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` per row, using only its text.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        is empty. Ties, e.g. for an unseen script, go to the language with the most training words.
        """
        if not self.languages:
            default_cols = F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias(
                "score"
            )
            return docs.select("doc_id", *default_cols)
        totals = self._text_scores(docs).withColumn("top", F.array_max("scores"))
        best_lang = F.get(
            F.lit(self.languages), F.array_position("scores", F.col("top")) - 1
        )
        # Words in a text are not independent, so scale the evidence to grow with sqrt(n_words).
        scale = F.sqrt(F.greatest("n_words", F.lit(1)))
        sum_exp = F.aggregate(
            "scores", F.lit(0.0), lambda acc, x: acc + F.exp((x - F.col("top")) / scale)
        )
        return totals.select(
            "doc_id",
            F.when(F.col("has_letter"), best_lang)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            (F.col("has_letter").cast("int") / sum_exp).alias("score"),
        )

    def _text_scores(self, docs: DataFrame) -> DataFrame:
        """Return each row's per-language ``scores``, summed over its head and tail words."""
        schema = (
            "has_letter boolean, n_words long, scores array<double>, words array<string>,"
            " times array<int>"
        )
        head_col = make_text_udf(self.head.score_texts, schema, WORD_SLICE_BYTES)(
            "text"
        )
        scored = docs.select("doc_id", head_col.alias("head")).select(
            "doc_id", "head.*"
        )
        hashes = F.transform("words", lambda word: F.xxhash64(word))
        new_cols = {"words": hashes, "row": F.monotonically_increasing_id()}
        scored = materialize(scored.withColumns(new_cols))

        tail = scored.select("row", F.inline(F.arrays_zip("words", "times")))
        tail = tail.join(
            self._tail_scores(docs).hint("merge"), F.col("words") == F.col("word")
        )
        tail = tail.groupBy("row").agg(self._summed(F.col("times")).alias("tail"))
        total_scores = F.coalesce(
            F.zip_with("scores", "tail", lambda a, b: a + b), "scores"
        )
        scored = scored.drop("words", "times").join(tail.hint("merge"), "row", "left")
        return scored.withColumn("scores", total_scores)

    def _tail_scores(self, docs: DataFrame) -> DataFrame:
        """Score each hashed tail ``word``, backing off to its longest known n-grams if unseen."""
        word_hash = F.xxhash64("item").alias("word")
        texts = docs.select("text")
        tail = flat_map_texts(
            texts, self.head.other_words, "item string", WORD_SLICE_BYTES
        )
        word_scores = self._by_item(self.words).hint("merge")
        tail = materialize(tail.distinct().join(word_scores, "item", "left"))

        schema = "size int, n_known long, scores array<double>, missing array<string>"
        head_col = make_text_udf(self.head.back_off, schema)("item").alias("head")
        unseen = tail.where(F.col("scores").isNull()).select(word_hash, head_col)
        unseen = materialize(unseen.select("word", "head.*"))
        missing = unseen.select("word", F.explode("missing").alias("item"))
        matched = LookupTable(self._by_item(self.ngrams)).join(
            missing, ["item"], spread_by="word"
        )
        matched = matched.selectExpr(
            "word", "length(item) AS size", "1L AS n_known", "scores"
        )
        by_size = unseen.drop("missing").unionByName(matched).groupBy("word", "size")
        by_size = by_size.agg(
            F.sum("n_known").alias("n_known"), self._summed().alias("scores")
        )
        means = F.transform(
            "scores", lambda score: score / F.greatest("n_known", F.lit(1))
        )
        backoff_scores = by_size.groupBy("word").agg(
            F.max_by(means, "size").alias("scores")
        )
        return (
            tail.dropna(subset="scores")
            .select(word_hash, "scores")
            .unionByName(backoff_scores)
        )

    def _by_item(self, entries: DataFrame) -> DataFrame:
        score = F.log1p(F.col("frequency") / UNSEEN_FREQUENCY)
        sums = (
            F.sum(F.when(F.col("lang") == lang, score).otherwise(0))
            for lang in self.languages
        )
        return entries.groupBy("item").agg(F.array(*sums).alias("scores"))

    def _summed(self, weight: Column | int = 1) -> Column:
        return F.array(
            *(F.sum(F.col("scores")[i] * weight) for i in range(len(self.languages)))
        )


def _collect_top_entries(entries: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` entries for the most frequent items, never splitting an item."""
    top = top_k_rows(
        entries.where(F.length("item") <= MAX_WORD_CHARS), "frequency", limit
    )
    max_freqs = top.groupBy("item").agg(F.max("frequency").alias("peak"))
    return top_k_rows(
        materialize(entries.join(F.broadcast(max_freqs), "item")), "peak", limit
    ).toArrow()


def _to_score_vectors(scores: np.ndarray) -> pa.ListArray:
    """Convert an (n_languages, n_groups) matrix to one list of scores per group."""
    return to_list_array(np.arange(scores.shape[1] + 1) * len(scores), scores.T.ravel())
