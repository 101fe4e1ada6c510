"""Score texts for toxicity after reversing obfuscation that would evade a word-level model."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygauge.llm.arrays import to_list_array, mix64, string_hashes
from skygauge.llm.corpus import (
    flat_map_texts,
    materialize_join_side,
    make_text_udf,
    text_or_empty,
)
from skygauge.llm.deobfuscation import Deobfuscator
from skygauge.llm.vocabulary import WORD_SLICE_BYTES, Tokens, top_k_rows, letter_tokens
from skygauge.session import materialize, materialize_with_aggregate

THRESHOLD = 0.7
STEM_CHARS = 5

# Pseudo-document count used to smooth each term towards the overall toxicity rate.
_PRIOR_DOCUMENTS = 4.0
_STANDARD_ERRORS = 1.5
_N_FEATURES = 9
_EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class _Lexicon:
    """Toxic and clean document frequencies of the words and stems associated with toxicity."""

    terms: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def features(
        self, restored: pa.Array, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute per-text features: length, and the total and density of word and stem evidence.

        With ``training_labels``, use leave-one-out counts so that each text is treated as unseen.
        """
        tokens = letter_tokens(restored)
        n_words = np.diff(tokens.offsets)
        columns = [np.log1p(n_words)]
        for terms, hashes in _words_and_stems(tokens):
            text_idx, term_ids, counts = terms.counts_by(np.arange(len(restored)))
            entry_idx = self.terms.get_indexer(hashes)[term_ids]
            text_idx = text_idx[entry_idx >= 0]
            counts = counts[entry_idx >= 0]
            entry_idx = entry_idx[entry_idx >= 0]
            n_toxic = self.toxic[entry_idx]
            n_clean = self.clean[entry_idx]
            if training_labels is not None:
                n_toxic = n_toxic - training_labels[text_idx]
                n_clean = n_clean - (1 - training_labels[text_idx])
            weights = (
                np.maximum(
                    _log_odds_lower_bound(n_toxic, n_clean, self.toxic_share, np), 0
                )
                ** 2
            )
            # Saturating the weights lets terms from low-resource languages contribute too.
            for weight in (weights, np.tanh(weights)):
                evidence = np.bincount(
                    text_idx, weight * (1 + np.log(counts)), len(restored)
                )
                columns += [
                    np.log1p(evidence),
                    np.log1p(100 * evidence / (n_words + 20)),
                ]
        return np.column_stack(columns)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression classifier over lexicon features learned from deobfuscated texts."""

    deobfuscator: Deobfuscator
    lexicon: _Lexicon
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_terms: int = 50_000
    ) -> "ToxicityModel":
        """Fit the model on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        All labelled documents are used for both the term counts and the regression, and the
        lexicon keeps the top ``max_terms`` terms. Null labels are ignored. Duplicate texts count
        once and are toxic if any copy is. With no examples, any text containing a word scores 0.5.
        """
        labels = labels.where(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
        labels = labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        examples = docs.select("doc_id", text_or_empty().alias("text"))
        examples = examples.join(materialize_join_side(labels), "doc_id")
        examples = materialize(
            examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )

        deobfuscator = Deobfuscator.fit(examples)
        lexicon = _fit_lexicon(examples, deobfuscator, max_terms)

        def extract_features(batch: pa.RecordBatch, texts: pa.Array) -> dict:
            features = lexicon.features(
                deobfuscator.restore(texts), batch["toxic"].to_numpy()
            )
            offsets = np.arange(len(texts) + 1) * _N_FEATURES
            return {
                "toxic": batch["toxic"],
                "features": to_list_array(offsets, features.ravel()),
            }

        schema = "toxic int, features array<double>"
        features_df = flat_map_texts(
            examples, extract_features, schema, WORD_SLICE_BYTES
        )
        return cls(deobfuscator, lexicon, _fit_logistic(features_df))

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the ``restored`` text and its ``score`` (0 if it has no words)."""
        return make_text_udf(
            self._assess, "restored string, score double", WORD_SLICE_BYTES
        )(text)

    def score(self, text: Column | str) -> Column:
        """Return only the ``score`` field of :meth:`assess`."""
        return make_text_udf(self._assess, "score double", WORD_SLICE_BYTES)(text)[
            "score"
        ]

    def predict(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) per row.

        Scores depend only on the full text, so null and duplicate ids have no effect. Null text is
        treated as empty.
        """
        scored = docs.select("doc_id", self.score("text").alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows that :meth:`predict` labels 0, preserving all columns."""
        return docs.where(self.score("text") < threshold)

    def _assess(self, texts: pa.Array) -> dict:
        restored = self.deobfuscator.restore(texts)
        features = self.lexicon.features(restored)
        scores = _sigmoid(features @ self.coefficients[1:] + self.coefficients[0])
        return {"restored": restored, "score": scores * (features[:, 0] > 0)}


def _words_and_stems(words: Tokens) -> list[tuple[Tokens, np.ndarray]]:
    """Return the word and stem tokens, each paired with the hashes of their distinct terms."""
    prefixes = pc.utf8_slice_codeunits(
        words.distinct, 0, STEM_CHARS
    ).dictionary_encode()
    stems = Tokens(
        prefixes.dictionary, prefixes.indices.to_numpy()[words.ids], words.offsets
    )
    return [
        (words, string_hashes(words.distinct).view(np.int64)),
        (stems, mix64(string_hashes(stems.distinct)).view(np.int64)),
    ]


def _log_odds_lower_bound(n_toxic, n_clean, toxic_share: float, backend):
    """Return a lower bound on a term's log odds ratio; ``backend`` is ``np`` or Spark's ``F``."""
    n_toxic = n_toxic + _PRIOR_DOCUMENTS * toxic_share
    n_clean = n_clean + _PRIOR_DOCUMENTS * (1 - toxic_share)
    log_odds_ratio = backend.log(n_toxic / n_clean * (1 - toxic_share) / toxic_share)
    return log_odds_ratio - _STANDARD_ERRORS * backend.sqrt(1 / n_toxic + 1 / n_clean)


def _fit_lexicon(
    examples: DataFrame, deobfuscator: Deobfuscator, max_terms: int
) -> _Lexicon:
    def count_terms(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        labels, parts = batch["toxic"].to_numpy(), []
        for terms, hashes in _words_and_stems(
            letter_tokens(deobfuscator.restore(texts))
        ):
            text_idx, term_ids, _ = terms.counts_by(np.arange(len(texts)))
            class_counts = np.bincount(
                2 * term_ids + labels[text_idx], minlength=2 * len(hashes)
            )
            parts.append((hashes, class_counts[0::2], class_counts[1::2]))
        return dict(zip(("term", "clean", "toxic"), map(np.concatenate, zip(*parts))))

    n_toxic, n_examples = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    toxic_share = (n_toxic + 1) / (n_examples + 2)
    partial_counts = flat_map_texts(
        examples, count_terms, "term long, clean long, toxic long", WORD_SLICE_BYTES
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    counts = counts.withColumn(
        "leaning", _log_odds_lower_bound(F.col("toxic"), F.col("clean"), toxic_share, F)
    )
    top_terms = top_k_rows(
        materialize(counts.where("leaning > 0")), "leaning", max_terms
    ).toArrow()
    terms, toxic_counts, clean_counts = (
        top_terms[name].to_numpy() for name in ("term", "toxic", "clean")
    )
    return _Lexicon(pd.Index(terms), toxic_counts, clean_counts, toxic_share)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(features_df: DataFrame, reg_param: float = 0.1) -> np.ndarray:
    """Fit an L2-penalised logistic regression by Newton's method; return intercept and weights."""
    features_df, n_examples = materialize_with_aggregate(features_df, F.count("*"))
    features_df = features_df.coalesce(1 + n_examples // _EXAMPLES_PER_TASK)
    penalty = np.diag([reg_param / 10] + [reg_param] * _N_FEATURES)
    weights = np.zeros(len(penalty))
    for _ in range(100):
        gradient, neg_hessian = _gradient_and_hessian(features_df, weights)
        step = np.linalg.solve(neg_hessian + penalty, gradient - penalty @ weights)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _gradient_and_hessian(
    features_df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and negative Hessian of the log-likelihood over all examples.

    Only per-partition sums are collected to the driver.
    """
    shape = (1 + len(weights), len(weights))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = (
                pc.list_flatten(batch["features"]).to_numpy().reshape(-1, _N_FEATURES)
            )
            design = np.column_stack([np.ones(len(features)), features])
            probabilities = _sigmoid(design @ weights)
            sums[0] += design.T @ (batch["toxic"].to_numpy() - probabilities)
            sums[1:] += (design.T * (probabilities * (1 - probabilities))) @ design
        yield pa.record_batch({"sums": [sums.ravel()]})

    partial_sums = features_df.mapInArrow(
        aggregate_partition, "sums array<double>"
    ).collect()
    total = sum((np.reshape(row.sums, shape) for row in partial_sums), np.zeros(shape))
    return total[0], total[1:]
