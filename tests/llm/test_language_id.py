import math

import numpy as np
import pytest

from shoplake.llm.language_id import LanguageModel, document_languages, fit_languages, identify_languages


def test_unseen_words_fall_back_to_the_longest_seen_ngrams():
    model = LanguageModel(["aa", "bb"], b"word\n2er\n2r$\n1e", np.log([[.5, .1], [.2, .4], [.2, .6], [.9, .1]]))
    assert model.evidence(["word", "lower", "e", "xx"]) == ([0, 1, 2, 3], [1.0, 0.5, 0.5, 1.0])
    assert model.predict("Lower")[0] == "bb"


def test_every_term_counts_as_plainly_counted(spark):
    rows = [("ab AB b", "xx"), ("ab c3d", "yy"), ("é\nab", "yy"), (None, "yy"), ("q", None)]
    model = fit_languages(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string"))
    words = {"xx": ["ab", "ab", "b"], "yy": ["ab", "c", "d", "é", "ab"]}
    for column, lang in enumerate(model.languages):
        for n in range(6):
            kinds = {x: [f"{n}{m[i:i + n]}" for w in own for m in [f"^{w}$"] for i in range(len(m) - n + 1)] if n else own
                     for x, own in words.items()}
            distinct = set(kinds["xx"]) | set(kinds["yy"])
            for term in distinct:
                want = math.log((kinds[lang].count(term) + 0.5) / (len(kinds[lang]) + 0.5 * (len(distinct) + 1)))
                assert model.log_frequencies[model.places[term], column] == pytest.approx(want, abs=1e-5)
            assert sum(t[:1] == str(n) if n else t.isalpha() for t in model.places) == len(distinct)


def test_held_out_texts_of_the_sample(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001)
    assert found.count() == truth.count()
    found = found.where("held_out").join(truth, "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97


def test_odd_documents(odd_documents, no_documents):
    model = fit_languages(odd_documents)
    found = identify_languages(odd_documents, model).toPandas()
    assert len(found) == odd_documents.count()
    letters = found["text"].map(lambda t: t is not None and any(map(str.isalpha, t)))
    assert (found["lang_pred"][~letters] == "und").all() and found["lang_pred"][letters].isin(["en", "de"]).all()
    assert found["lang_score"].between(0, 1).all()
    assert identify_languages(no_documents, model).collect() == []


def test_nothing_to_learn_from(odd_documents, no_documents):
    found = identify_languages(odd_documents, fit_languages(no_documents)).toPandas()
    assert set(found["lang_pred"]) == {"und"}
