"""Test repetition metrics against a brute-force reference implementation."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skygauge.llm.repetition import _measure, repetition_report
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    make_text_array,
)

TEXT_FRAGMENTS = ["a ", "b ", "é# ", "\n", "\r\n", " ", "a b a b a b a b\n", " |"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
)


def brute_force_repetition_stats(text):
    def split_words(fragment):
        return [word.decode() for word in fragment.encode().split()]

    words, lines = split_words(text), text.split("\n")
    word_chars = len("".join(words))
    dup_lines = [
        line for n, line in enumerate(lines) if split_words(line) and line in lines[:n]
    ]
    trigrams, eight_grams = (
        [tuple(words[i : i + n]) for i in range(len(words) - n + 1)] for n in (3, 8)
    )
    dup_3gram_positions = {
        i + k
        for i, gram in enumerate(trigrams)
        if gram in trigrams[:i]
        for k in range(3)
    }
    counts = Counter(eight_grams)
    dup_8gram_positions = {
        i + k
        for i, gram in enumerate(eight_grams)
        if counts[gram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": len(dup_8gram_positions),
        "dup_line_share": len("".join(split_words(" ".join(dup_lines))))
        / max(word_chars, 1),
        "dup_3gram_share": sum(len(words[i]) for i in dup_3gram_positions)
        / max(word_chars, 1),
    }


@given(TEXTS)
def test_metrics_match_brute_force(texts):
    metrics = _measure(make_text_array(texts), {3})
    for row, text in enumerate(texts):
        actual = {name: column[row] for name, column in metrics.items()}
        assert actual == pytest.approx(brute_force_repetition_stats(text))


def test_filter_flags_at_threshold_boundaries(spark):
    repeated_span = "a b c d e f g h i j k l m n o"
    long_line = "x" * 200
    texts = [
        generate_text(0, 19),
        generate_text(1, 20),
        f"{repeated_span} {generate_text(2, 70)} {repeated_span}",
        f"{repeated_span} {generate_text(3, 69)} {repeated_span}",
        f"{long_line}\n{generate_text(4, 30)}\n{long_line}",
    ]
    report = repetition_report(make_documents(spark, texts))
    assert collect_sorted_rows(
        report, "doc_id", "n_repeat_words", "base_failed", "kept"
    ) == [
        (0, 0, True, False),
        (1, 0, False, True),
        (2, 30, False, True),
        (3, 30, True, False),
        (4, 0, False, False),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_sorted_rows(
        repetition_report(make_edge_case_documents(spark)), "doc_id", "n_words", "kept"
    ) == [
        (None, 40, True),
        *[(n, 0, False) for n in (1, 2, 3)],
        *[(n, 40, True) for n in (4, 4, 5, 5)],
        (6, 150_000, True),
        (7, 1, False),
    ]
    assert repetition_report(make_documents(spark, [])).collect() == []
