import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, empty, blank and very long texts, repeated rows and clashing column names."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("the", "an", "str", "qu", "ble", "ñe", "ö") for b in ("a", "er", "ing", "ou", "st,")]
    texts = [" ".join(rng.choices(words, k=rng.choice((1, 3, 4, 40, 400)))) for _ in range(60)]
    texts += [texts[0], texts[3], texts[3].upper(), None, None, "", " \t\n ", "a", "%% \U0001f600 …",
              "x" * 30_000, " ".join(rng.choices(words, k=20_000)), "a<|endoftext|>b  c\n  d "]
    rows = [(i, t, rng.choice(("en", "de", None)), None, None) for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[7], None, "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("size", "shard", "tokens", "member", "fingerprint", "score", "p", "word", "label"):
        docs = docs.withColumn(name, docs["lang"])
    return docs.repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
