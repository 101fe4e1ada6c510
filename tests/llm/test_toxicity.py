"""Test deobfuscation and toxicity scoring with synthetic insults and obfuscated variants."""

import pytest

from skygauge.llm.deobfuscation import Deobfuscator
from skygauge.llm.queries import read, toxicity_scores
from skygauge.llm.toxicity import ToxicityModel
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    make_text_array,
)

INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATION_CASES = {
    "you 1d10t": "you idiot",
    "1D107!": "idiot!",
    "so $tup!d, you l0s3r": "so stupid, you loser",
    "you i d i o t you": "you idiot you",
    "s.t.u.p.1.d": "stupid",
    "stu-pid lo_ser": "stupid loser",
    "stuuuuupid foooool": "stupid fool",
    "iiddiioott": "idiot",
    "f 0 0 1 and 10ser": "fool and loser",
    "stuupid iddiot": "stupid idiot",
    "you loserr, you fool": "you loser, you fool",
    "you i  d  i  o  t you": "you idiot you",
    "i. d. i. o. t": "idiot",
    "l - 0 - s - e - r": "loser",
}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    insults = [
        f"{INSULTS[n % 4]} {INSULTS[n // 4 % 4]}" if n % 3 == 0 else ""
        for n in range(240)
    ]
    texts = [
        f"so you {insult} and {generate_text(n, 30)}"
        for n, insult in enumerate(insults)
    ]
    label_rows = [(n, int(bool(insult))) for n, insult in enumerate(insults)]
    return ToxicityModel.fit(make_documents(spark, texts), labels(spark, label_rows))


def test_restores_obfuscated_words(model):
    restored = model.deobfuscator.restore(make_text_array(list(OBFUSCATION_CASES)))
    assert restored.to_pylist() == list(OBFUSCATION_CASES.values())


def test_plain_text_is_only_lowercased(model):
    texts = [
        "",
        "In 2017, 100 + 35 = 135.",
        "Karo mitu!!! Sela, nope.\nSo you.",
        generate_text(1, 200),
    ]
    assert model.deobfuscator.restore(make_text_array(texts)).to_pylist() == [
        t.lower() for t in texts
    ]


def test_preserves_double_letters_in_known_words(spark):
    deobfuscator = Deobfuscator.fit(
        make_documents(spark, ["loser " * 200 + "looser looser loseer"])
    )
    assert deobfuscator.restore(make_text_array(["looser loseer"])).to_pylist() == [
        "looser loser"
    ]


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    prefixes = ("idiot loser", "1d10t l o s e r", "so you")
    texts = [f"{prefix} {generate_text('new', 30)}" for prefix in prefixes]
    scored_docs = make_documents(spark, texts).select(
        "doc_id", model.assess("text").alias("found")
    )
    plain, obfuscated, clean = (row[1] for row in collect_sorted_rows(scored_docs))
    assert obfuscated == plain and plain.score > 0.9 and clean.score < 0.1


def test_predicts_held_out_labels(spark, sample_dir):
    joined = toxicity_scores(spark, sample_dir).join(
        read(spark, sample_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted_rows(joined.filter("held_out"), "toxic", "predicted")
    assert (
        outcomes.count((0, 1)) <= 1
        and outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0)) > 0
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = make_edge_case_documents(spark)
    scores = collect_sorted_rows(model.predict(docs))
    assert (
        scores[1:4] == [(n, 0, 0) for n in (1, 2, 3)] and scores[0][1:] == scores[4][1:]
    )
    filtered_docs = model.drop_toxic(docs)
    assert (
        filtered_docs.columns == docs.columns and filtered_docs.count() == docs.count()
    )
    assert model.predict(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks", [[], [(4, 0), (4, 0), (5, None), (None, 1), (1, 0), (99, 1)]]
)
def test_flags_no_documents_without_toxic_training_examples(spark, marks):
    docs = make_edge_case_documents(spark).filter("doc_id IS NULL OR doc_id < 6")
    scores = collect_sorted_rows(
        ToxicityModel.fit(docs, labels(spark, marks)).predict(docs), "score"
    )
    assert len(scores) == 8 and max(scores) <= (0.5,)


def test_fit_uses_all_labeled_documents(spark):
    text_expr = "concat(if(id % 3 = 0, 'idiot ', 'hello '), id) AS text"
    docs = spark.range(0, 51_000, 1, 2).selectExpr(
        "id AS doc_id", text_expr, "int(id % 3 = 0) AS toxic"
    )
    fitted_model = ToxicityModel.fit(docs.drop("toxic"), docs.drop("text"))
    assert fitted_model.lexicon.toxic.max() == 17_000
    # If the regression was fit on all rows, scores sum to the label total minus the regularization term.
    (score_sum,) = fitted_model.predict(docs).groupBy().sum("score").first()
    assert score_sum == pytest.approx(
        17_000 - 0.01 * fitted_model.coefficients[0], abs=0.01
    )
