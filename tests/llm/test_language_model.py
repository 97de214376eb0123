import math
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from shoplake.llm import language_model
from shoplake.llm.language_model import PRIOR, document_scores, score_texts


def tokens_of(text):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for blank in "\t\n\r\v\f":
        text = text.replace(blank, " ")
    return [w for w in text.split(" ") if w] + [None]


def plain_scores(rows):
    """The same model with dictionaries and exact counts."""
    texts = [(tokens_of(r["text"]), r["held_out"]) for r in rows]
    words, pairs = Counter(), Counter()
    for tokens, out in texts:
        if not out:
            words.update(tokens)
            pairs.update(zip(tokens, tokens[1:]))
    total, distinct = sum(words.values()), len(words)
    for tokens, _ in texts:
        base = [(words[t] + 1) / (total + distinct + 1) for t in tokens]
        score = [base[0]] + [(pairs[a, b] + PRIOR * p) / (words[a] + PRIOR) for a, b, p in zip(tokens, tokens[1:], base[1:])]
        yield len(tokens), sum(words[t] > 0 for t in tokens), total, sum(map(math.log10, base)), sum(map(math.log10, score))


@pytest.mark.parametrize("block_bytes", [1 << 30, 20_000])
def test_matches_plain_counting(odd_documents, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    docs = odd_documents.withColumn("held_out", odd_documents["doc_id"] % 3 == 1)
    rows = docs.collect()
    want = sorted(((r["doc_id"] if r["doc_id"] is not None else -1, *s) for r, s in zip(rows, plain_scores(rows))))
    found = sorted((r[0] if r[0] is not None else -1, *r[2:]) for r in score_texts(docs, parts=5).collect())
    assert len(found) == len(want)
    for a, b in zip(found, want):
        assert a[:4] == b[:4]
        assert a[4] == pytest.approx(b[4], rel=1e-9)
        assert a[5] == pytest.approx(b[5], abs=0.02 * a[1])


def test_context_helps_on_held_out_texts(spark, sf001):
    found = document_scores(spark, sf001).where("held_out").toPandas()
    assert found["score"].sum() > found["base_score"].sum()


def test_no_documents(no_documents):
    assert score_texts(no_documents.selectExpr("doc_id", "text", "true as held_out")).collect() == []


def test_words_with_like_hashes_stay_apart_after_a_context(spark):
    """Made-up words, two of which agree in the last 24 bits of their hashes."""
    seen = {}
    for word in (f"w{k}" for k in range(1_000_000)):
        other = seen.setdefault(xxh64_intdigest(word.encode()) & 0xFFFFFF, word)
        if other != word:
            break
    texts = [f"bridge {other}"] * 20 + [f"river {word}", "river stone"]
    rows = [(i, t, False) for i, t in enumerate(texts)] + [(100, f"bridge {word}", True), (101, "bridge stone", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs).where("held_out").collect()}
    assert abs(scores[100] - scores[101]) < 1e-9
