"""Test HMM recursions against brute-force path enumeration, and scores against token counts."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from skygauge.llm.arrays import counts_to_offsets
from skygauge.llm.hidden_markov import HiddenMarkovModel
from skygauge.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    corpus_expectations,
)
from skygauge.llm.queries import text_likelihoods
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    make_text_array,
)
from tests.work import work_done

HMM = HiddenMarkovModel.initial(np.full(4, 0.25), n_states=3, seed=1)
SEQUENCES = [[1, 2, 0], [0], [3, 1, 1, 2, 0], [2, 0]]
SMALL_TRAINING_CONFIG = TrainingConfig(
    own_symbols=20, word_classes=8, head_words=30, warm_up_rounds=2, passes=1
)


def enumerate_state_paths(symbols):
    for states in itertools.product(range(3), repeat=len(symbols)):
        step_probs = (
            HMM.transitions[(0, *states[:-1]), states] * HMM.emissions[symbols, states]
        )
        yield states, step_probs.prod()


def test_forward_algorithm_matches_sum_over_all_paths():
    offsets = counts_to_offsets(list(map(len, SEQUENCES)))
    actual = HMM.log10_likelihoods(np.concatenate(SEQUENCES), offsets)
    assert 10**actual == pytest.approx(
        [sum(p for _, p in enumerate_state_paths(seq)) for seq in SEQUENCES]
    )


def test_expected_counts_across_partitions_match_brute_force(spark):
    expected = np.zeros((3 + 4, 3))
    for symbols in SEQUENCES:
        total = sum(p for _, p in enumerate_state_paths(symbols))
        for states, p in enumerate_state_paths(symbols):
            np.add.at(expected, ((0, *states[:-1]), states), p / total)
            np.add.at(expected, (3 + np.array(symbols), states), p / total)
    rows = [(True, np.array(symbols, "<u4").tobytes()) for symbols in SEQUENCES]
    segments = spark.createDataFrame(
        rows, "opens_text boolean, symbols binary"
    ).repartition(2)
    np.testing.assert_allclose(corpus_expectations(segments, HMM), expected, atol=1e-5)


def test_counts_are_exact_for_words_outside_broadcast_vocabulary(spark):
    def tokenize(text):
        return [*text.encode().lower().split(), None]

    train_texts = [f"The É the é {generate_text(n, 60)}" for n in range(20)]
    eval_texts = [
        *train_texts[:3],
        f"THE the unseen unseen {generate_text('new', 200)}",
        "",
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    model = LanguageModel.fit(make_documents(spark, train_texts), SMALL_TRAINING_CONFIG)
    rows = collect_sorted_rows(model.score(make_documents(spark, eval_texts)))
    for (_, *stats, score), tokens in zip(rows, map(tokenize, eval_texts), strict=True):
        base_score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        n_known = sum(token in counts for token in tokens)
        assert stats == pytest.approx(
            [len(tokens), n_known, counts.total(), base_score], rel=1e-12
        )
        assert score < 0


def test_each_frequent_word_has_its_own_emission_row(spark):
    words = [f"word{n}" for n in range(70_000)]
    texts = [" ".join(words[n : n + 500]) for n in range(0, len(words), 500)] * 16 + [
        "rare"
    ]
    config = TrainingConfig(head_words=30, warm_up_rounds=1, passes=1)
    model = LanguageModel.fit(make_documents(spark, texts), config)
    symbols, _ = model.alphabet.look_up(make_text_array(words))
    assert len(set(symbols)) == len(words)
    assert len(model.chain.emissions) == 1 + len(words) + config.word_classes


def test_model_learns_word_order(spark):
    subjects = ["cats", "dogs"]
    verbs = ["see", "chase"]
    objects = ["mice", "balls"]
    sentences = [
        " ".join(words * 4) for words in itertools.product(subjects, verbs, objects)
    ]
    model = LanguageModel.fit(
        make_documents(spark, sentences * 20), TrainingConfig(word_classes=1)
    )
    docs = make_documents(
        spark, ["cats see mice dogs see balls", "mice see cats balls see dogs"]
    )
    (_, ordered_score), (_, reversed_score) = collect_sorted_rows(
        model.score(docs), "doc_id", "score"
    )
    assert ordered_score > reversed_score + 2


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir):
    held_out = text_likelihoods(spark, sample_dir).filter(
        "held_out AND n_known = n_tokens"
    )
    score, base_score = held_out.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    empty_docs = make_documents(spark, [])
    rows = collect_sorted_rows(
        LanguageModel.fit(docs, SMALL_TRAINING_CONFIG).score(docs),
        "doc_id",
        "n_known",
        "score",
    )
    assert [row[1] for row in rows] == [41, 1, 1, 1, 41, 41, 41, 41, 150_001, 2]
    assert all(-math.inf < row[2] < 0 for row in rows) and rows[4] == rows[5]
    untrained = LanguageModel.fit(empty_docs, SMALL_TRAINING_CONFIG)
    assert untrained.score(empty_docs).collect() == []
    (row,) = untrained.score(make_documents(spark, ["two words"])).collect()
    assert tuple(row)[1:5] == (3, 0, 0, pytest.approx(0)) and math.isfinite(row.score)


def test_training_does_not_shuffle_one_matrix_per_input_partition(spark):
    cores = spark.sparkContext.defaultParallelism
    words = " ".join(f"w{n}" for n in range(2000))
    docs = spark.range(0, 6 * cores, 1, 6 * cores).selectExpr(
        "id AS doc_id", f"'{words}' AS text"
    )
    with work_done(spark) as metrics:
        model = LanguageModel.fit(
            docs, TrainingConfig(word_classes=8, min_count=1, warm_up_rounds=1)
        )
    assert metrics["bytes"] < 4 * cores * model.chain.emissions.nbytes
