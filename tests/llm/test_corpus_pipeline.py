"""All stages of the corpus pipeline on small tables of made-up texts."""

import corpus_pipeline
import pytest


@pytest.fixture()
def folder(spark, words, tmp_path):
    def write(docs, labels):
        spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_empty_tables_give_an_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0


def test_stages_keep_good_documents_and_the_columns(spark, folder, words):
    texts = {i: words(120, i) for i in range(60)} | {i: "#$% " * 90 for i in range(60, 90)}
    texts |= {90: texts[3], 91: texts[3] + " end", 92: None}
    path = folder([(i, t, "xx", "web", len(t or "")) for i, t in texts.items()], [(i, int(i < 60), 0) for i in range(0, 90, 2)])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).checkpoint()
        assert docs.columns == columns, name
    kept = {r.doc_id for r in docs.collect()}
    assert not kept & {*range(60, 90), 92} and len(kept & {3, 90, 91}) <= 1
    assert len(kept & set(range(60))) >= 50  # the classifier learned from thirty good texts only
    assert {r.doc_id for r in corpus_pipeline.run(spark, path).collect()} == kept
