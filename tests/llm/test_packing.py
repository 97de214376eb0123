import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shoplake.llm import packing
from shoplake.llm.encoding import vocabulary_file
from shoplake.llm.packing import B, K1, LexicalIndex, pack


def test_every_id_lies_in_one_piece(odd_documents, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 9_000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    ids = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack(docs, vocabulary_file(), window=256).collect():
        part = np.array(ids[row["doc_id"]][row["start"]:row["start"] + row["length"]], "<u4")
        assert row["length"] == len(part) and row["ids_crc32"] == zlib.crc32(part)
        assert row["doc_tokens"] == len(ids[row["doc_id"]])
        pieces[row["doc_id"]].append((row["start"], row["length"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert set(pieces) == set(ids)
    short = 0
    for runs, whole in [(runs, len(ids[i])) for i, runs in pieces.items()] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(runs):
            assert start == at
            at += length
        assert at == whole if whole else at <= 256
        short += whole is None and at < 256
    assert short <= docs.rdd.getNumPartitions()


def test_windows_hold_related_documents(spark):
    topics = [[f"{t}{k}" for k in range(40)] for t in ("zebra", "quartz", "violin", "turbine")]
    rows = [(i, " ".join(topics[i % 4][(i * 7 + k) % 40] for k in range(25))) for i in range(200)]
    found = pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), vocabulary_file(), 512).toPandas()
    found["topic"] = found["doc_id"] % 4
    assert found.groupby("sequence_id")["topic"].nunique().mean() < 1.6


def test_neighbours_are_those_of_full_bm25():
    rng = np.random.default_rng(3)
    documents = [np.append(rng.zipf(1.3, rng.integers(50, 600)) % 3000 + 2, 1).astype(np.uint32) for _ in range(300)]
    index, unused = LexicalIndex(documents), np.ones(300, bool)
    counts = np.array([np.bincount(d, minlength=3002) for d in documents])
    spread, lengths = (counts > 0).sum(axis=0), counts.sum(axis=1)
    gains = (np.log1p((300 - spread + 0.5) / (spread + 0.5)) * counts * (K1 + 1)
             / (counts + K1 * (1 - B + B * lengths / lengths.mean())[:, None]))
    for seed in range(200):
        unused[seed] = False
        scores = gains[:, counts[seed] > 0].sum(axis=1)[unused]
        found = index.related(documents[seed], unused)
        assert len(found) == unused.sum() and unused[found].all()
        assert np.allclose(gains[found][:, counts[seed] > 0].sum(axis=1), np.sort(scores)[::-1])


def test_repeated_rows_and_no_documents(odd_documents, no_documents):
    found = pack(odd_documents, vocabulary_file()).where("start = 0")
    assert found.count() == odd_documents.count()
    assert pack(no_documents, vocabulary_file()).collect() == []
