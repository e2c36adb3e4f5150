"""The pipeline over a small corpus with planted cases."""

from __future__ import annotations

import corpus_pipeline
from matchlens.llm.shared import new_path
from tests.llm.rows import documents, odd_texts, prose
from tests.llm.test_scans import toxic_corpus


def test_stages_keep_columns_and_drop_planted_cases(spark):
    # Made-up corpus: labelled documents with made-up insults, a near copy and a shared passage.
    rows, passage = toxic_corpus(300, 8), prose(77, 60, 60)
    texts = [(1000 + k, t) for k, t, _ in rows] + [t for t in odd_texts() if t[0]] + [
        (5000, prose(91, 300)), (5001, prose(91, 300) + " more"), (5002, prose(92, 50) + "\n" + passage), (5003, passage)]
    folder = new_path(spark, "tables")
    documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1000 + k, 1, y) for k, _, y in rows], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        path = new_path(spark, "stage")
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        ids = {r.doc_id for r in docs.collect()}
        if name == "toxicity":
            assert ids == {k for k, _ in texts} - {1000 + k for k, _, y in rows if y}
        if name == "line dedup":
            assert docs.where("doc_id = 5003").first().text == ""
        if name == "simhash near-dedup":
            assert 5000 in ids and 5002 in ids and 2 not in ids
    assert corpus_pipeline.run(spark, folder).count() > 0
