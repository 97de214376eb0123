import random
from collections import Counter

import numpy as np
import pytest

from shoplake.llm import spelling_variants as sv


def is_near(a, b):
    """Whether exactly one inserted, deleted or replaced character turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    found = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if other != word and is_near(word, other)]
        best = min(near, default=(0, None))
        found[word] = (n, len(near), best[1], -best[0]) if best[1] and -best[0] >= 5 * n else (n, len(near), None, None)
    rows = set()
    for word, (n, n_near, form, form_n) in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        rows.add((word, n, n_near, form, form_n, root))
    return rows


@pytest.fixture(scope="module")
def counts():
    """Made-up words, many of them one or more changes from another, with ties, chains and one very long pair."""
    rng = random.Random(4)
    found = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abcdeéÿ×", k=rng.choice((5, 6, 7, 9))))
        n = 5 ** rng.choice((3, 4, 5))
        for _ in range(8):
            found[word] = n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(("", "a", "é", word[at] + "b")) + word[at + rng.choice((0, 1)):]
            n = max(1, n // rng.choice((1, 5, 6)))
    return found + Counter({"x" * 40_000: 50, "x" * 40_001: 2})


@pytest.mark.parametrize("characters", [1 << 15, 60])
def test_variants_equal_a_search_over_all_pairs(spark, counts, monkeypatch, characters):
    monkeypatch.setattr(sv, "BLOCK_CHARACTERS", characters)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    found = sv.group_variants(words).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == expected(counts)


def test_one_change_at_every_place():
    for word in ("aab", "abab", "aaaa"):
        for i in range(len(word) + 1):
            longer = word[:i] + "a" + word[i:]
            a, b = (np.frombuffer(w.encode(), np.uint8)[None] for w in (word, longer))
            assert sv.one_change(a, b).all()
    assert not sv.one_change(*(np.frombuffer(w, np.uint8)[None] for w in (b"abc", b"acbd"))).any()


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([("The É-tat’s ÉTAT x1y",), ("the",), (None,), ("",), ("語the\U0001f600",)], "text string")
    assert {tuple(r) for r in sv.count_words(docs).collect()} == {("the", 3), ("É", 1), ("tat", 1), ("s", 1), ("ÉtaT".replace("T", "t"), 1),
                                                                  ("x", 1), ("y", 1)}


def test_odd_documents(spark, odd_documents, no_documents):
    assert sv.document_spellings(no_documents).collect() == []
    found = sv.document_spellings(odd_documents)
    counts = {r.word: r.n for r in sv.count_words(odd_documents).collect() if len(r.word) >= 6 and r.n >= 5}
    assert {tuple(r) for r in found.collect()} == expected(counts)
