"""Detects licence notices by classifying each paragraph and verifying matches against templates.

A multinomial logistic regression on sparse word n-grams assigns each paragraph a licence family or
``unknown``. It is trained on known notices augmented with word deletion and surrounding text, with
ordinary corpus paragraphs as negatives, and calibrated on held-out examples.
"""

import itertools
import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.llm import license_templates
from skygauge.llm.arrays import GOLDEN_RATIO_64, Words, expand_groups, to_list_array
from skygauge.llm.corpus import hash_sample, make_text_udf

UNKNOWN = "unknown"
MAX_NGRAM_LENGTH = 3
# Paragraphs end at a blank line or at a line break after sentence-ending punctuation.
PARAGRAPH_BREAK_PATTERN = r"[.!?]\s*\n|\n[ \t\r]*\n"

_WORD_BYTE_TABLE = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
_EXAMPLES_PER_FAMILY = 240
_BACKGROUND_CHARS = 2000
_NOTICE_SCHEMA = "paragraph int, family string, probability double, similarity double"


class _SparseBinaryMatrix(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the dense matrix ``weights``."""
        sums = [
            np.bincount(self.rows, column[self.columns], self.n_rows)
            for column in weights.T
        ]
        return np.column_stack(sums)


@dataclass(frozen=True)
class LicenseScanner:
    """A licence classifier (class 0 is ``unknown``) with each family's template word bigrams."""

    classes: list[str]
    ngrams: pd.Index
    weights: np.ndarray
    bias: np.ndarray
    template_pairs: dict[str, list[frozenset]]
    min_probability: float = 0.5
    min_similarity: float = 0.6

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] | None = None,
        max_paragraphs: int = 2000,
        seed: int = 0,
    ) -> "LicenseScanner":
        """Train on ``templates`` (notices keyed by family), defaulting to the built-in ones.

        Negatives are a hash sample of up to ``max_paragraphs`` paragraphs from ``docs``, each at
        most 2,000 characters, excluding any that match a template. ``docs`` may be empty.
        """
        templates = templates or license_templates.templates_by_family()
        bigrams = {
            family: list(map(_word_bigrams, texts))
            for family, texts in templates.items()
        }
        all_bigrams = list(itertools.chain(*bigrams.values()))
        sample = _sample_paragraphs(docs, max_paragraphs)
        background = [
            text
            for text in sample
            if _max_template_containment(text, all_bigrams) < cls.min_similarity
        ]

        vocab_texts = [
            *itertools.chain(*templates.values()),
            *license_templates.HARD_NEGATIVES,
        ]
        hashes = [
            hashes
            for _, hashes in _iter_ngram_hashes(
                pa.array(vocab_texts, pa.large_string())
            )
        ]
        ngrams = pd.Index(np.unique(np.concatenate(hashes)))

        def build_dataset(fold: int) -> tuple[_SparseBinaryMatrix, np.ndarray]:
            examples = _generate_examples(
                templates, background[fold::2], random.Random(2 * seed + fold)
            )
            texts, labels = zip(*examples)
            return _extract_features(
                pa.array(texts, pa.large_string()), ngrams
            ), np.array(labels)

        weights, bias = _fit_softmax(*build_dataset(0), len(ngrams), len(templates) + 1)
        held_out, labels = build_dataset(1)
        scale, shift = _calibrate(held_out.times(weights) + bias, labels)
        weights = scale * weights
        bias = scale * bias + shift
        return cls([UNKNOWN, *templates], ngrams, weights, bias, bigrams)

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return each paragraph's calibrated probabilities over ``classes``."""
        features = _extract_features(paragraphs.cast(pa.large_string()), self.ngrams)
        return _softmax(features.times(self.weights) + self.bias)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's confirmed ``notices`` and the ``license`` of the most probable one.

        A paragraph is a notice if its predicted family reaches ``min_probability`` and it contains
        at least ``min_similarity`` of the word bigrams in one of that family's templates. Ties go
        to the first notice. Rows without a notice, including null and empty texts, get licence
        ``unknown`` with null ``probability`` and ``similarity``. Every paragraph is scanned,
        results depend only on a row's text and not its id, and no shuffle is needed.
        """
        notices_udf = make_text_udf(
            self._notices, f"notices array<struct<{_NOTICE_SCHEMA}>>"
        )
        scanned = docs.select("doc_id", notices_udf("text")["notices"].alias("notices"))
        max_prob = F.array_max("notices.probability")
        best_notice = F.get(
            F.filter("notices", lambda notice: notice["probability"] == max_prob), 0
        )
        return scanned.select(
            "doc_id",
            F.coalesce(best_notice["family"], F.lit(UNKNOWN)).alias("license"),
            best_notice["probability"].alias("probability"),
            best_notice["similarity"].alias("similarity"),
            "notices",
        )

    def _notices(self, texts: pa.Array) -> dict:
        paragraphs_by_text = pc.split_pattern_regex(texts, PARAGRAPH_BREAK_PATTERN)
        paragraphs = paragraphs_by_text.flatten()
        text_idx, paragraph_idx = expand_groups(
            np.diff(paragraphs_by_text.offsets.to_numpy())
        )
        probabilities = self.probabilities(paragraphs)
        predicted = probabilities.argmax(axis=1)
        confidence = probabilities.max(axis=1)
        similarity = np.zeros(len(paragraphs))
        for i in np.flatnonzero((predicted > 0) & (confidence >= self.min_probability)):
            template_bigrams = self.template_pairs[self.classes[predicted[i]]]
            similarity[i] = _max_template_containment(
                paragraphs[i].as_py(), template_bigrams
            )
        confirmed = np.flatnonzero(similarity >= self.min_similarity)
        notices = pa.record_batch(
            {
                "paragraph": paragraph_idx[confirmed],
                "family": pa.array(self.classes).take(predicted[confirmed]),
                "probability": confidence[confirmed],
                "similarity": similarity[confirmed],
            }
        )
        offsets = np.searchsorted(text_idx[confirmed], np.arange(len(texts) + 1))
        return {"notices": to_list_array(offsets, notices.to_struct_array())}


def _sample_paragraphs(docs: DataFrame, size: int) -> list[str]:
    sample = hash_sample(docs.select("text").dropna(), size, "text")
    paragraphs = sample.select(
        F.explode(F.split("text", PARAGRAPH_BREAK_PATTERN)).alias("text")
    )
    candidates = paragraphs.where(
        F.length("text").between(1, _BACKGROUND_CHARS)
    ).distinct()
    return [
        row.text for row in candidates.orderBy(F.xxhash64("text")).limit(size).collect()
    ]


def _word_bigrams(text: str) -> frozenset:
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return frozenset(itertools.pairwise(words))


def _max_template_containment(paragraph: str, templates: Sequence[frozenset]) -> float:
    """Return the largest fraction of any template's word bigrams found in the paragraph."""
    bigrams = _word_bigrams(paragraph)
    return max(
        len(template & bigrams) / max(len(template), 1) for template in templates
    )


def _iter_ngram_hashes(
    texts: pa.Array, vocab: pd.Index | None = None
) -> Iterator[tuple]:
    """Yield text indices and word n-gram hashes for each n, restricted to ``vocab`` if given."""
    words = Words.of(pc.ascii_lower(texts), _WORD_BYTE_TABLE)
    word_hashes, (text_idx, _) = words.hashes(), expand_groups(words.counts)
    starts = np.arange(len(word_hashes))
    ngram_hashes = word_hashes
    for n in range(1, MAX_NGRAM_LENGTH + 1):
        if vocab is not None:
            is_known = vocab.get_indexer(ngram_hashes) >= 0
            starts = starts[is_known]
            ngram_hashes = ngram_hashes[is_known]
        yield text_idx[starts], ngram_hashes
        has_next_word = starts + n < words.offsets[text_idx[starts] + 1]
        starts = starts[has_next_word]
        ngram_hashes = (
            ngram_hashes[has_next_word] * GOLDEN_RATIO_64 + word_hashes[starts + n]
        )


def _extract_features(texts: pa.Array, ngrams: pd.Index) -> _SparseBinaryMatrix:
    """Build binary n-gram presence features, which are not diluted by text around a notice."""
    flat_idx = [
        rows * len(ngrams) + ngrams.get_indexer(h)
        for rows, h in _iter_ngram_hashes(texts, ngrams)
    ]
    return _SparseBinaryMatrix(
        *np.divmod(np.unique(np.concatenate(flat_idx)), len(ngrams)), len(texts)
    )


def _generate_examples(
    templates: Mapping[str, Sequence[str]],
    background: Sequence[str],
    rng: random.Random,
) -> Iterator[tuple[str, int]]:
    """Yield (paragraph, label) for augmented hard negatives and notices, then background text."""
    for label, texts in enumerate(
        [license_templates.HARD_NEGATIVES, *templates.values()]
    ):
        for text in itertools.islice(
            itertools.cycle(texts), max(_EXAMPLES_PER_FAMILY, len(texts))
        ):
            words = text.split()
            if len(words) > 4 and rng.random() < 0.4:
                del words[rng.randrange(len(words))]
            if background and rng.random() < 0.4:
                words.insert(rng.choice([0, len(words)]), rng.choice(background))
            yield " ".join(words), label
    yield from ((text, 0) for text in ["", *background])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax(
    features: _SparseBinaryMatrix,
    labels: np.ndarray,
    n_features: int,
    n_classes: int,
    ridge: float = 0.3,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a ridge-penalised multinomial logistic regression by AdaGrad; return weights and bias."""
    transposed = _SparseBinaryMatrix(features.columns, features.rows, n_features)
    parameters = np.zeros((n_features + 1, n_classes))
    squared_grad_sum = np.full_like(parameters, 1e-9)
    for _ in range(120):
        errors = _softmax(features.times(parameters[:-1]) + parameters[-1])
        errors[np.arange(len(labels)), labels] -= 1
        gradient = np.vstack(
            [transposed.times(errors) + ridge * parameters[:-1], errors.sum(0)]
        )
        squared_grad_sum += gradient**2
        parameters -= gradient / np.sqrt(squared_grad_sum)
    return parameters[:-1], parameters[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and ``unknown`` class shift that minimise log loss."""
    is_unknown = np.arange(logits.shape[1]) == 0

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = _softmax(params[0] * logits + params[1] * is_unknown)
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    param_grid = itertools.product(np.geomspace(0.25, 4, 17), np.linspace(-4, 4, 17))
    scale, shift = min(param_grid, key=log_loss)
    return scale, shift * is_unknown
