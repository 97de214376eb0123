import itertools

import numpy as np
import pytest

from shoplake.llm.sharding import cut_evenly, shard_documents, write_shards


@pytest.mark.parametrize("seed", range(30))
def test_largest_shard_is_the_smallest_possible(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice([1, 2, 3, 50], size=rng.integers(1, 10))
    shards = int(rng.integers(2, 5))
    cuts = [0, *cut_evenly(sizes, shards), len(sizes)]
    best = min(max(sizes[a:b].sum() for a, b in zip((0, *c), (*c, len(sizes))))
               for c in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
    assert max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:])) == best


def test_shards_are_even_whole_and_numbered(odd_documents):
    found = shard_documents(odd_documents, 4).toPandas()
    assert len(found) == odd_documents.count()
    assert found.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    texts = {r["doc_id"]: len((r["text"] or "").encode()) + 1 for r in odd_documents.collect()}
    assert all(texts[i] == s for i, s in zip(found["doc_id"], found["size"]) if i == i)


def test_sample_documents_differ_by_little(spark, sf001):
    sizes = (shard_documents(spark.read.parquet(f"{sf001}/documents.parquet")).groupBy("shard").sum("size")
             .toPandas()["sum(size)"])
    assert len(sizes) == 16 and sizes.max() < 1.1 * sizes.mean()


def test_no_documents(no_documents):
    assert shard_documents(no_documents).collect() == []


def test_written_shards_hold_whole_documents(spark, odd_documents, tmp_path):
    path = str(tmp_path / "shards")
    docs = odd_documents.select("doc_id", "text")
    write_shards(docs, path, 3)
    back = spark.read.parquet(path)
    assert back.select("shard").distinct().count() == 3
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, docs.collect()))
