import random
import re
from collections import Counter, defaultdict

import pytest

from shoplake.llm.collocations import collocations, document_collocations


def expected(rows, least, listed):
    """The same list from plain counts of all phrases."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\\x0a-\\x0d]", lower):
            own = re.findall("[^\\x20\\x09]+", piece)
            words[lang or "und"] += len(own)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(own[i:i + k]) for i in range(len(own) - k + 1))
    found = []
    for lang, n in counts.items():
        frequent = [p for p in n if len(p) > 1 and n[p] >= least]
        contained = Counter()
        for p in frequent:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    contained[p[i:i + k]] = max(contained[p[i:i + k]], n[p])
        best = []
        for p in frequent:
            score, k = min((2_000_000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            if 100 * contained[p] < 80 * n[p]:
                best.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:listed], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, repeated words, odd blanks and marks, other scripts, nulls and one very long text."""
    rng = random.Random(6)
    words = ["The", "of", "a", "a", "Éa", "x1", "–", "語", " ", "z\x1c"]
    phrases = ["new york city", "a a a a a", "by  and\tlarge", "of the\x0bof the", "in as much as", "über allen gipfeln ist"]
    texts = []
    for _ in range(400):
        parts = rng.choices(words, k=rng.choice((0, 3, 30))) + rng.choices(phrases, k=rng.choice((0, 1, 2)))
        rng.shuffle(parts)
        texts.append((rng.choice((" ", "  ", ". ", " ,", "\n")).join(parts), rng.choice(("en", "fr", None, "und"))))
    return texts + [(None, "en"), ("", "en"), (" . ", None), (None, "xx"), (" ".join(rng.choices(words, k=20_000)), "en"), texts[7]]


@pytest.mark.parametrize("sizes", [{}, {"block_words": 500, "group_phrases": 2_000}])
def test_phrases_equal_plain_counts(spark, rows, sizes):
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "lang as block", "text as phrase", "1 as n").repartition(3)
    found = collocations(docs, least=5, listed=40, **sizes).collect()
    assert sorted(map(tuple, found)) == expected(rows, 5, 40)


def test_odd_documents(odd_documents, no_documents):
    assert collocations(no_documents).collect() == []
    rows = [(r.text, r.lang) for r in odd_documents.select("text", "lang").collect()]
    assert sorted(map(tuple, collocations(odd_documents).collect())) == expected(rows, 30, 2_000)


def test_documents_of_the_sample(spark, sf001):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, document_collocations(spark, sf001).collect())) == expected(rows, 30, 2_000)
