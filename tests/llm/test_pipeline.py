"""Test the five-stage corpus pipeline end to end on synthetic data."""

import corpus_pipeline
from skygauge.llm.corpus import is_held_out
from skygauge.llm.toxicity import ToxicityModel
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def write_corpus(spark, data_dir, docs, labels, benchmark_items):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    for name, rows, schema in (
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", benchmark_items, "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    base_rows = [
        (n, generate_text(n, 80) + " idiot loser" * (n % 4 == 0))
        for n in range(100, 220)
    ]
    benchmark_text = generate_text("item", 20)
    unique_line = generate_text("own", 30)
    injected_rows = [
        (300, f"{generate_text(300, 80)} 1d10t l o s e r"),
        (301, generate_text(101, 80)),
        (302, f"{generate_text(102, 80)}\n{unique_line}"),
        (303, replace_random_words(generate_text(103, 80), 0, 1)),
        (304, f"{generate_text(304, 40)} {benchmark_text}"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + base_rows + injected_rows)
    )
    labels = [(n, int(n % 4 == 0)) for n, _ in base_rows]
    data_dir = write_corpus(spark, tmp_path, docs, labels, [(0, benchmark_text)])
    packed = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    dropped_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_output.dtypes == docs.dtypes
        dropped_ids = docs.select("doc_id").exceptAll(stage_output.select("doc_id"))
        dropped_by_stage[name], docs = [
            doc_id for (doc_id,) in collect_sorted_rows(dropped_ids)
        ], stage_output
    assert dropped_by_stage == {
        "toxicity": [*range(100, 220, 4), 300],
        "line_dedup": [5, 301],
        "near_dedup": [None, 2, 3, 4, 303],
        "decontamination": [304],
    }
    assert collect_sorted_rows(docs.filter("doc_id = 302"), "text", "n_chars") == [
        (unique_line, len(unique_line))
    ]
    assert collect_sorted_rows(
        packed.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_all_stages_handle_empty_input(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, make_documents(spark, []), [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_toxicity_stage_uses_all_training_labels(spark, tmp_path, monkeypatch):
    text_expr = "concat(if(id % 4 = 0, 'idiot ', 'hello '), id) AS text"
    labeled_docs = spark.range(0, 66_000, 1, 2).selectExpr(
        "id AS doc_id", text_expr, "int(id % 4 = 0) AS toxic"
    )
    labeled_docs.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(ToxicityModel, "drop_toxic", lambda model, docs: model)
    model = corpus_pipeline.toxicity(spark, labeled_docs.drop("toxic"), str(tmp_path))
    assert (
        model.lexicon.toxic.max()
        == labeled_docs.filter(~is_held_out(3)).filter("toxic = 1").count()
    )
