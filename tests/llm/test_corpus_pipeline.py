import pytest

import corpus_pipeline
from shoplake.llm.decontamination import find_leaks


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_missing_documents(spark, sf001, odd_documents, no_documents, name, stage):
    result = stage(spark, odd_documents, sf001)
    if name != "packing":
        assert result.columns == odd_documents.columns
    assert 0 < result.select("doc_id").distinct().count() <= odd_documents.count()
    assert stage(spark, no_documents, sf001).count() == 0


def test_only_near_copies_go_whatever_their_ids(spark, sf001):
    river, tower = ("the river runs past " + " ".join(f"{w}{k}" for k in range(60)) for w in ("stone", "window"))
    rows = [(None, river, "a"), (None, tower, "b"), (7, "one short text about apples", "c"), (7, "another note on winter trains", "d"),
            (8, "same text twice in the table", "e"), (8, "same text twice in the table", "e"), (9, river, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rows string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted({text for _, text, _ in rows})
