import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm.toxicity import (HASH_BITS, PENALTY, document_toxicity, fit_toxicity, log_count_ratios, ngrams,
                                   score_toxicity, training_rows)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; those labelled toxic hold an invented insult."""
    rng = random.Random(1)
    plain = [a + b for a in ("river", "stone", "cloud", "paper") for b in ("", "s", "ing", "less", "ful", "ed")]
    rows = []
    for i in range(1200):
        words = rng.choices(plain, k=rng.choice((5, 50, 500)))
        toxic = int(i % 5 == 0)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(("Grubwit", "snorkbag"))
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_one_insult_in_a_long_text_is_found(labelled):
    model = fit_toxicity(labelled.where("doc_id < 900"))
    found = score_toxicity(labelled.where("doc_id >= 900"), model).toPandas()
    assert found[found["toxic"] == 1]["toxicity"].min() > 0.5
    assert found[found["toxic"] == 0]["toxicity"].max() < 0.2


def test_weights_equal_a_plain_fit(labelled):
    """Newton steps over a dense matrix of all n-grams, written as a regression on the texts, find the same scores."""
    rows = labelled.where("doc_id < 150").toPandas()
    held = np.zeros((len(rows), 1 << HASH_BITS), np.float32)
    for i, text in enumerate(rows["text"]):
        held[i, ngrams(text)] = 1
    toxic = rows["toxic"].to_numpy()
    held = held[:, held.any(axis=0)]
    scaled = held * log_count_ratios(held[toxic == 1].sum(axis=0), held[toxic == 0].sum(axis=0), toxic.sum(), (1 - toxic).sum())
    alike, shares, bias = (scaled @ scaled.T).astype(np.float64), np.zeros(len(rows)), 0.0
    for _ in range(50):  # weights are shares of the texts, so the fit needs as many unknowns as there are texts
        chance = 1 / (1 + np.exp(-(alike @ shares + bias)))
        spread = np.maximum(chance * (1 - chance), 1e-12)
        system = np.block([[alike + PENALTY * np.diag(1 / spread), np.ones((len(rows), 1))], [np.ones((1, len(rows))), 0]])
        found = np.linalg.solve(system, np.append(alike @ shares + bias + (toxic - chance) / spread, 0))
        shares, bias = found[:-1], found[-1]
    model = fit_toxicity(labelled.where("doc_id < 150"))
    want = 1 / (1 + np.exp(-(alike @ shares + bias)))
    assert np.abs(rows["text"].map(model.score) - want).max() < 0.02


def test_odd_documents(labelled, odd_documents):
    found = score_toxicity(odd_documents, fit_toxicity(labelled)).toPandas()
    assert len(found) == odd_documents.count()
    assert found["toxicity"].between(0, 1).all()


def test_missing_labels_and_no_documents(labelled, no_documents):
    assert score_toxicity(no_documents, fit_toxicity(labelled)).collect() == []
    unlabelled = labelled.withColumn("toxic", F.lit(None).cast("int"))
    assert score_toxicity(labelled.limit(3), fit_toxicity(unlabelled)).agg(F.max("toxicity")).first()[0] < 1e-6
    nothing = labelled.sparkSession.createDataFrame([], labelled.schema)
    assert score_toxicity(labelled.limit(3), fit_toxicity(nothing)).agg(F.max("toxicity")).first()[0] < 1e-6
    only_toxic = labelled.where("toxic = 1")
    assert score_toxicity(labelled.limit(3), fit_toxicity(only_toxic)).agg(F.min("toxicity")).first()[0] > 0.9


def test_rare_ngrams_carry_less_weight():
    ratios = log_count_ratios(np.array([1, 300, 30]), np.array([0, 3, 300]), 400, 4000)
    assert 0 < ratios[0] < 0.5 * ratios[1] and abs(ratios[2]) < 0.01 and ratios[1] > 3


def test_many_insults_in_few_toxic_texts(spark):
    """Made-up texts; each invented insult is in three of the texts that the classifier learns from."""
    rng = random.Random(2)
    plain = [a + b for a in ("river", "stone", "cloud", "paper") for b in ("", "s", "ing", "less", "ful", "ed")]
    insults = ["grubwit", "snorkbag", "fumplehead", "dozzlemug", "quibface", "yackjaw", "blivetnose", "moxchump", "vunkard", "zilthog"]
    rows = []
    for i in range(440):
        words = rng.choices(plain, k=30)
        if i < 40:
            words[rng.randrange(30)] = insults[i % 10]
        rows.append((i, " ".join(words), int(i < 40)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    unseen = "doc_id < 10 or doc_id >= 340"
    found = score_toxicity(texts.where(unseen), fit_toxicity(texts.where(f"not ({unseen})"))).toPandas()
    assert found[found["toxic"] == 1]["toxicity"].min() > 0.3 > found[found["toxic"] == 0]["toxicity"].max()


def test_held_out_labels_are_not_read(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = document_toxicity(spark, sf001)
    assert training_rows(docs, labels).join(scored.where("held_out"), "doc_id").isEmpty()
    found = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert scored.count() == docs.count()
    assert found[found["toxic"] == 1]["score"].median() > found[found["toxic"] == 0]["score"].quantile(0.95)
