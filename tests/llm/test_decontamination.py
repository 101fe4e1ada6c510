"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import re

import pytest

from skygauge.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from skygauge.llm.queries import benchmark_contamination, read
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    OTHER,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and buys {3} apples there. On the way home {4} gives away"
    " half of them. How many {5} does {6} walk for each apple that is left?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", 3, "miles", 12, "Tom", "miles", "Tom")
NAMES_ONLY_TEXT = "Ann Bob Cid Dot Eve Fay Gus Hal Ivy Jon Kim Lee Max Ned"


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def test_detects_copies_and_consistent_reparameterisations(spark, either_scale):
    questions = [BENCHMARK_ITEM, NAMES_ONLY_TEXT, "Why do owls sleep by day?", "Yes."]
    items = make_benchmark(spark, list(enumerate(questions, 1)))
    cases = [
        (f"{generate_text(0, 30)} {BENCHMARK_ITEM} {generate_text(1, 30)}", (1, False)),
        (BENCHMARK_ITEM.upper().replace(" ", "!! "), (1, False)),
        (BENCHMARK_ITEM.lower(), (1, False)),
        (BENCHMARK_ITEM.title(), (1, False)),
        (
            QUESTION_TEMPLATE.format(
                "Jo Ann", "twenty five", "km", 9, "Jo Ann", "km", "Jo Ann"
            ),
            (1, True),
        ),
        (BENCHMARK_ITEM.replace("On the way home", "Then, walking back,"), (1, False)),
        (" ".join(BENCHMARK_ITEM.split()[:13]), (1, False)),
        (
            QUESTION_TEMPLATE.format(
                "Élise", "4.5", "km", "ten", "Élise", "km", "Élise"
            ),
            (1, True),
        ),
        (
            QUESTION_TEMPLATE.format("Ann", 4, "km", 9, "Bob", "hours", "Cid"),
            (None, False),
        ),
        (" ".join(BENCHMARK_ITEM.split()[:12]), (None, False)),
        (NAMES_ONLY_TEXT, (2, False)),
        (generate_text(2, 30).title(), (None, False)),
        ("They ask: why do owls sleep by day", (3, False)),
        ("Yes.", (None, False)),
    ]
    report = contamination_report(
        make_documents(spark, [text for text, _ in cases]), items
    )
    expected = [
        (doc_id, leak[0] is not None, *leak) for doc_id, (_, leak) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(
            report, "doc_id", "contaminated", "item_id", "reparameterised"
        )
        == expected
    )


def test_detects_reparameterised_questions_with_many_slots(spark):
    template = "{} has {} kg, {} has {} kg, {} has {} kg. Who has most?"
    questions = [template.format("Tom", 3, "Ann", 4, "Bob", 5), "Convert 5 miles to km"]
    items = make_benchmark(
        spark, list(enumerate([*questions, "The Quick Brown Fox"], 1))
    )
    texts = [
        template.format("Sue", 7, "Joe", 8, "Max", 9),
        "Convert 7 miles to km",
        template.format("Sue", 7, "Sue", 7, "Sue", 7),
        "Convert 7 km to km",
        "The Old Town Hall",
    ]
    leaks = find_leaks(make_documents(spark, texts), items)
    actual = collect_sorted_rows(
        leaks, "doc_id", "item_id", "coverage", "reparameterised"
    )
    assert actual == [(0, 1, 1.0, True), (1, 2, 1.0, True)]


def test_numeric_document_matches_only_verbatim_sequences(spark):
    sequences = [
        " ".join(map(str, range(0, 20 * step, step))) for step in range(1, 2001)
    ]
    text = " ".join(map(str, range(0, 7 * 50_000, 7)))
    leaks = find_leaks(
        make_documents(spark, [text]),
        make_benchmark(spark, list(enumerate(sequences, 1))),
    )
    assert collect_sorted_rows(leaks, "item_id", "coverage", "reparameterised") == [
        (7, 1.0, False)
    ]


def test_plan_has_no_python_udfs_or_cartesian_joins(spark):
    leaks = find_leaks(
        make_documents(spark, [BENCHMARK_ITEM]),
        make_benchmark(spark, [(1, BENCHMARK_ITEM)]),
    )
    plan = leaks._jdf.queryExecution().executedPlan().toString()
    assert not re.findall("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_sample_corpus_contamination_matches_substring_search(spark, sample_dir):
    items = [row.text for row in read(spark, sample_dir, "benchmark").collect()]
    docs = read(spark, sample_dir).collect()
    expected = sorted(
        (doc.doc_id, any(item in doc.text for item in items)) for doc in docs
    )
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    items = [
        (9, OTHER),
        (9, OTHER),
        (8, OTHER),
        (None, LONG_TEXT[-300:]),
        (1, None),
        (2, ""),
    ]
    report = contamination_report(docs, make_benchmark(spark, items)).cache()
    assert report.count() == docs.count()
    contaminated = collect_sorted_rows(
        report.where("contaminated"), "doc_id", "n_items", "item_id"
    )
    assert contaminated == [(5, 2, 8), (6, 1, None)]
    clean_docs = drop_contaminated(docs, make_benchmark(spark, items))
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id") == [
        (n,) for n in (None, 1, 2, 3, 4, 4, 5, 7)
    ]


@pytest.mark.parametrize(
    "texts, items", [([], [(1, BENCHMARK_ITEM)]), ([BENCHMARK_ITEM], [])]
)
def test_empty_tables(spark, texts, items):
    report = contamination_report(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert collect_sorted_rows(report, "contaminated") == [(False,)] * len(texts)
