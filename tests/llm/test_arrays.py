"""Tests for the array and join helpers shared by the operators."""

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skygauge.llm import corpus
from skygauge.llm.arrays import Words, span_coverage_mask, iter_text_slices
from skygauge.llm.vocabulary import character_ngram_counts, top_k_rows, letter_tokens
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_text_array

TEXTS = st.lists(
    st.text("abÉλ́\0  \t\n\x0b\x1c.1", max_size=30), min_size=1, max_size=6
)


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words.of(make_text_array(["skipped", *texts])[1:])
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    flat = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat
    assert (
        len(set(words.hashes()))
        == len(set(zip(words.hashes(), flat)))
        == len(set(flat))
    )


@given(TEXTS)
def test_letter_tokens_are_lowercase_letter_sequences(texts):
    vocabulary, token_ids, offsets = letter_tokens(make_text_array(texts))
    actual = [
        vocabulary.take(token_ids[i:j]).to_pylist()
        for i, j in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(r"[\p{L}\p{M}]+", text.lower()) for text in texts]


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 9))))
def test_span_coverage_mask_is_union_of_spans(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    expected = {index for start, size in spans for index in range(start, start + size)}
    assert (
        set(np.flatnonzero(span_coverage_mask(starts, starts + sizes, 30))) == expected
    )


def test_text_slices_include_every_text_without_splitting():
    slices = list(
        iter_text_slices(
            make_text_array(["aaaa", None, "b" * 50, "", "cc", "d"]), size=4
        )
    )
    assert [(offset, batch.to_pylist()) for offset, batch in slices] == [
        (0, ["aaaa"]),
        (1, ["", "b" * 50]),
        (3, ["", "cc", "d"]),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_matches_regular_join(spark, either_scale, monkeypatch, how):
    monkeypatch.setattr(corpus, "HOT_KEYS", 2)
    df = spark.range(90).withColumn("key", F.expr("if(id < 30, 0, id % 12)"))
    key_counts = df.groupBy("key").count().filter("key != 5")
    joined = corpus.join_skewed(df, key_counts, ["key"], "count", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(key_counts, "key", how)
    )


def test_hash_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(corpus.hash_sample(spark.range(0, 9000, 1, n), 50, "id"))
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50


def test_character_ngram_counts_and_top_k_rows(spark):
    words = spark.createDataFrame([("ab", 2), ("b", 1)], "word string, n long")
    counts = character_ngram_counts(words, 2)
    assert dict(counts.collect()) == {
        " ": 6,
        "a": 2,
        "b": 3,
        " a": 2,
        "ab": 2,
        "b ": 3,
        " b": 1,
    }
    assert dict(top_k_rows(counts, "n", 5).collect()) == {" ": 6, "b": 3, "b ": 3}
