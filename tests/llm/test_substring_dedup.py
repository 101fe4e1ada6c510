"""Test suffix automata and substring deduplication against brute-force sliding-window search."""

import random
from importlib import resources

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skygauge.llm.queries import deduplicated_substrings
from skygauge.llm.substring_dedup import substring_dedup_report
from skygauge.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(texts, width):
    seen = set()
    for words in map(str.split, texts):
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        dup_positions = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(width)
        }
        seen.update(windows)
        yield [word for i, word in enumerate(words) if i not in dup_positions]


@given(
    st.lists(st.text("abc", max_size=12), max_size=5), st.text("abc"), st.integers(0, 5)
)
def test_matching_statistics_use_only_earlier_passages(passages, query, doc_id):
    def longest_match_length(end):
        suffixes = (query[start:end] for start in range(end))
        return next(
            (
                len(suffix)
                for suffix in suffixes
                if any(suffix in p for p in passages[:doc_id])
            ),
            0,
        )

    actual = SuffixAutomaton.of(enumerate(passages)).matching_statistics(query, doc_id)
    assert list(actual) == [longest_match_length(end + 1) for end in range(len(query))]


@pytest.mark.parametrize("min_words", [13, 70])
def test_dedup_matches_brute_force_across_shards(spark, min_words):
    rng = random.Random(min_words)
    source_words = generate_text("source", 600).split()

    def sample_span():
        start = rng.randrange(len(source_words))
        return " ".join(
            source_words[start : start + rng.choice([8, 12, 13, 14, 69, 70, 150])]
        )

    texts = [
        f"{sample_span()} {generate_text(n, n % 70)}\n{sample_span()}\t{sample_span()}"
        for n in range(90)
    ]
    # With a two-word vocabulary, nearly all 8-grams are duplicated but few 13-grams are.
    texts += [" ".join(rng.choices("ab", k=90)) for _ in range(30)] + texts[:3] * 15
    rng.shuffle(texts)
    report = substring_dedup_report(
        make_documents(spark, texts), min_words, shard_blocks=5
    )
    rows = collect_sorted_rows(report, "doc_id", "n_words", "n_removed", "text")
    assert [text.split() for *_, text in rows] == list(
        brute_force_dedup(texts, min_words)
    )
    assert all(
        n_words - n_removed == len(text.split()) for _, n_words, n_removed, text in rows
    )


def test_dedup_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    statement = (
        resources.files("skygauge.llm") / "deduplicated_substrings.sql"
    ).read_text("utf-8")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(statement).fetchall())
    assert collect_sorted_rows(deduplicated_substrings(spark, sample_dir)) == expected


def test_handles_edge_cases_and_empty_input(spark):
    overlapping_doc = with_conflicting_columns(
        make_documents(spark, [(8, f"own\n{generate_text(2999, 50)}  words ")])
    )
    report = substring_dedup_report(
        make_edge_case_documents(spark).union(overlapping_doc)
    ).cache()
    assert collect_sorted_rows(report.filter("n_removed > 0")) == [
        (5, 40, 40, ""),
        (8, 52, 50, "own\nwords "),
    ]
    assert collect_sorted_rows(report.filter("doc_id < 3")) == [
        (1, 0, 0, ""),
        (2, 0, 0, ""),
    ]
    assert report.count() == 11
    assert substring_dedup_report(make_documents(spark, [])).collect() == []
