"""Test patience diff and the removal of duplicate line blocks from later documents."""

import random

from hypothesis import given
from hypothesis import strategies as st

from skygauge.llm.line_dedup import line_dedup_report, remove_common_blocks
from skygauge.llm.patience import common_blocks, patience_matches
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

A, B, C, D, E = (generate_text(name, 8) for name in "abcde")


@given(st.text("abcdef", max_size=14), st.text("abcdef", max_size=14))
def test_matches_pair_equal_lines_in_increasing_order(a, b):
    matches = patience_matches(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(i < x and j < y for (i, j), (x, y) in zip(matches, matches[1:]))
    assert bool(matches) == bool(set(a) & set(b))


def test_alignment_anchors_on_unique_lines():
    assert patience_matches("x}}}Uy", "pU}}}q") == [(4, 1)]
    assert common_blocks("abcxde", "abcde") == [range(0, 3), range(3, 5)]


def test_removes_aligned_blocks_from_later_documents(spark):
    short_lines = ["one", "two", "three", "four", "five", "six"]
    cases = [
        ([A, "ok", B, C], [A, "ok", B, C]),
        ([D, f"  {A}\r", "", "ok", B, "", E], [D, "", E]),
        (["ok", "fresh start", "ok"], ["fresh start"]),
        ([C, "between", A, C], ["between"]),
        (["also new", C, "between"], ["also new"]),
        (short_lines, short_lines),
        (["zero", *short_lines], ["zero"]),
    ]
    report = line_dedup_report(
        make_documents(spark, ["\n".join(lines) for lines, _ in cases])
    )
    assert collect_sorted_rows(report, "doc_id", "n_lines", "n_removed", "text") == [
        (n, len(lines), len(lines) - len(expected_lines), "\n".join(expected_lines))
        for n, (lines, expected_lines) in enumerate(cases)
    ]


def test_deduplicates_short_line_between_unique_lines(spark):
    def make_text(n, *shared_lines):
        return "\n".join(
            [
                generate_text(f"above {n}", 8),
                *shared_lines,
                generate_text(f"below {n}", 8),
            ]
        )

    short_lines = ["Read more."] * 40 + ["x"] * 2
    report = line_dedup_report(
        make_documents(
            spark, [make_text(n, line) for n, line in enumerate(short_lines)]
        )
    )
    assert collect_sorted_rows(report, "doc_id", "text") == [
        (n, make_text(n) if line in short_lines[:n] else make_text(n, line))
        for n, line in enumerate(short_lines)
    ]


def test_removes_duplicate_lines_regardless_of_frequency_or_position(
    spark, either_scale
):
    rng = random.Random(1)
    pool = LONG_TEXT.split("\n")[:900]
    lines_per_doc = [[A, *rng.choices(pool, k=4)] for _ in range(120)] + [
        pool,
        pool[::-1],
    ]
    rng.shuffle(lines_per_doc)
    seen, expected = set(), []
    for n, lines in enumerate(lines_per_doc):
        expected.append((n, "\n".join(line for line in lines if line not in seen)))
        seen.update(lines)
    report = line_dedup_report(
        make_documents(spark, ["\n".join(lines) for lines in lines_per_doc])
    )
    assert collect_sorted_rows(report, "doc_id", "text") == expected


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    changed = line_dedup_report(docs).filter("n_removed > 0")
    assert collect_sorted_rows(changed, "doc_id", "source_id", "text") == [(5, 4, "")]
    deduplicated = remove_common_blocks(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(docs.exceptAll(deduplicated), "doc_id", "lang") == [
        (5, "xa")
    ]
    assert line_dedup_report(make_documents(spark, [])).collect() == []
