"""Test ProbMinHash against exact probability Jaccard, and clusters against all-pairs comparison."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from skygauge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from skygauge.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from tests.helpers import LARGE_DATA_SETTINGS, collect_sorted_rows, settings
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    make_text_array,
)


def weights_of(text, width=5):
    words = text.lower().split()
    counts = Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )
    return Counter({shingle: 1 + math.log(n) for shingle, n in counts.items()})


def brute_force_probability_jaccard(a, b):
    x, y = np.array([(a[shingle], b[shingle]) for shingle in a | b]).T
    return sum(
        1 / np.maximum(x / a[shingle], y / b[shingle]).sum() for shingle in a & b
    )


def brute_force_classes(texts):
    weights, cluster_ids = list(map(weights_of, texts)), list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
        if (
            min_id != max_id
            and brute_force_probability_jaccard(weights[i], weights[j]) >= 0.8 - 1e-9
        ):
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ("a a a a a b c", "a b c c c d"),
        ("a b", "b a"),
        ("a", "b"),
        (generate_text(0, 900), generate_text(0, 500)),
    ],
)
def test_signature_match_rate_approximates_probability_jaccard(a, b):
    shingles = weighted_shingles(make_text_array([a, b]), 1)
    exact = brute_force_probability_jaccard(weights_of(a, 1), weights_of(b, 1))
    signature_a, signature_b = compute_signatures(shingles, 8000)
    assert (signature_a == signature_b).mean() == pytest.approx(exact, abs=0.02)
    split = shingles.offsets[1]
    _, i, j = np.intersect1d(*np.split(shingles.hashes, [split]), return_indices=True)
    x = shingles.shares[i]
    y = shingles.shares[split + j]
    assert probability_jaccard(x, y) == pytest.approx(exact)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "few words", generate_text(1, 300)]
    batch_signatures = compute_signatures(
        weighted_shingles(make_text_array(texts), 5), 125
    )
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(weighted_shingles(make_text_array([text]), 5), 125)
            == signature
        ).all()


def test_clusters_match_brute_force_with_large_buckets(spark):
    template = generate_text("template", 150)
    passage = generate_text("passage", 90)
    texts = [replace_random_words(template, n, 2 + n % 3) for n in range(40)]
    texts += [replace_random_words(template, 100 + n, 1) for n in range(3)]
    texts += [f"{passage} {generate_text(n, 8 + n)}" for n in range(40)]
    texts += [f"{passage} {generate_text(n, 9 + n)}" for n in range(30, 40)]
    texts += itertools.accumulate(
        range(6),
        lambda t, n: replace_random_words(t, n, 2),
        initial=generate_text(1, 150),
    )
    texts += [
        generate_text("edge", 104),
        generate_text("edge", 84),
        generate_text("past", 104),
        generate_text("past", 83),
    ]
    texts += ["short one", "Short  ONE", "short two", *[generate_text("copy", 30)] * 40]
    expected = brute_force_classes(texts)
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}):
        clusters = near_duplicate_clusters(
            make_documents(spark, texts), SimilarityConfig(tile_shingles=600)
        )
        assert collect_sorted_rows(clusters) == [
            (n, c, expected.count(c), n != c) for n, c in enumerate(expected)
        ]


def test_short_near_duplicates_form_one_cluster_across_tiles(spark):
    texts = [f"{generate_text('short', 30)} ending{n}" for n in range(300)] + [
        generate_text("apart", 30)
    ]
    clusters = near_duplicate_clusters(
        make_documents(spark, texts), SimilarityConfig(tile_shingles=200)
    )
    expected = [(n, 0, 300, n > 0) for n in range(300)] + [(300, 300, 1, False)]
    assert collect_sorted_rows(clusters) == expected


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, "xa"), (4, "xa"), (5, None), (6, "xa"), (7, None)]
    assert collect_sorted_rows(deduplicated, "doc_id", "lang") == expected


def test_empty_input_produces_no_clusters(spark):
    assert near_duplicate_clusters(make_documents(spark, [])).collect() == []
