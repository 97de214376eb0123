import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import nearest_neighbours
from shoplake.llm.nearest_neighbours import embedding_neighbours, nearest


def plain(vectors, queries, k):
    """Every cosine, sorted."""
    found = {}
    for q in queries:
        a = vectors[q]
        scores = [(-float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b))), v) for v, b in vectors.items()
                  if v != q and len(a) == len(b)]
        found[q] = sorted(scores)[:k]
    return found


def check(found, want):
    rows = {}
    for r in found.collect():
        rows.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(rows) == {q for q, near in want.items() if near}
    for q, near in want.items():
        assert len(rows.get(q, {})) == len(near)
        for rank, (score, vec) in enumerate(near, 1):
            assert rows[q][rank][1] == pytest.approx(-score, abs=1e-12)
            assert rows[q][rank][0] == vec


def test_sample_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    vectors = {i: np.array(v, np.float64) for i, v in zip(table["vec_id"], table["embedding"])}
    check(embedding_neighbours(spark, sf001), plain(vectors, [i for i in vectors if i % 50 == 0], 5))


def test_odd_vectors_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "QUERY_BLOCK", 3)
    monkeypatch.setattr(nearest_neighbours, "CANDIDATE_BLOCK", 7)
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=6) for i in range(60)}
    vectors |= {60: np.eye(6)[0], 61: np.eye(6)[0], 62: np.eye(6)[0], 63: np.array([1.0, 2.0]), 64: np.full(6, 1e-30)}
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    unusable = [(70, None), (71, []), (72, [0.0] * 6), (73, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (74, [float("nan")] * 6),
                (75, [float("inf"), 1.0, 0.0, 0.0, 0.0, 0.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + rows[:2] + [(i, v, "x") for i, v in unusable],
                                  "vec_id long, embedding array<double>, score string")
    check(nearest(table.where("vec_id % 4 = 0"), table, 5), plain(vectors, [i for i in vectors if i % 4 == 0], 5))
    assert nearest(table.where("vec_id > 99"), table).collect() == []
    assert nearest(table, table.where(F.lit(False))).collect() == []
