"""Score texts with an n-gram language model of the whole collection.

Documents are dealt into blocks of a few megabytes.  A block sends each distinct
word and n-gram once, with its count, to the task that keeps this part of the
model.  That task adds up the counts of all blocks, builds a trie of them and
answers every block's n-grams from it.  So the model grows with the collection
but no machine holds more than a part, and a word that is in every document
still makes only one row per block.

The probability of a word is smoothed by the shorter context:
``(count(context, word) + PRIOR * shorter) / (count(context) + PRIOR)``, which adds
up to one over all words; without context it is ``(count + 1) / (tokens + distinct + 1)``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.ngram_trie import Trie, decoded
from shoplake.llm.samples import held_out
from shoplake.session import materialize

#: Longest n-gram.
ORDER = 2
#: How many observations the shorter context weighs as much as.
PRIOR = 30.0
#: Bytes of text in a block, about.
BLOCK_BYTES = 16 << 20
#: The hash bits that tell words apart after the same context.
#: A pair that was never seen is mistaken for another with a chance of the context's successors over 2 ** bits.
WORD_BITS = 32
HELD_OUT_OF, HELD_OUT = 7, 2


def planes(numbers: np.ndarray) -> bytes:
    """The numbers byte by byte, all first bytes first, which compresses well in a shuffle."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``planes`` wrote."""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def differences(ascending: np.ndarray) -> np.ndarray:
    """Each number less the one before it: mostly small numbers, whose first bytes compress to nothing."""
    return np.diff(ascending, prepend=np.uint64(0))


@dataclass
class Level:
    """The distinct n-grams of one length in a block, ordered by the part of the model that keeps them."""

    ngrams: np.ndarray
    parts: np.ndarray
    place: np.ndarray  #: of each token's n-gram in ``ngrams``, or -1 where the text has not yet that many words


def read_block(texts: pa.ChunkedArray, parts: int) -> tuple[np.ndarray, list[Level]]:
    """The document of each token in a block, and the n-grams that end there.

    Words are runs of anything but ASCII white space, A-Z in lower case; an end
    token follows the last one.
    """
    from xxhash import xxh64_intdigest

    known: dict[bytes, int] = {b"": 0}  # no word is empty: this is the end token
    tokens, lengths = [], []
    for text in texts:
        words = (text.as_py() or "").encode().lower().split()
        tokens += [known.setdefault(w, len(known)) for w in words]
        tokens.append(0)
        lengths.append(len(words) + 1)
    words = np.array([xxh64_intdigest(w) for w in known], np.uint64)[tokens]
    document = np.repeat(np.arange(len(lengths)), lengths)
    before = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    levels = []
    for n in range(1, ORDER + 1):
        ngrams, context = words, np.zeros(len(words), np.uint64)
        for back in range(n - 1, 0, -1):
            context = (context + np.r_[words[:back], words[:-back]]) * np.uint64(0x9E3779B97F4A7C15)
        if n > 1:
            ngrams = context >> np.uint64(32) << np.uint64(32) | words & np.uint64((1 << WORD_BITS) - 1)
        whole = before >= n - 1
        distinct, own = np.unique(ngrams[whole], return_inverse=True)
        # The word's last bits spread a frequent context over several parts.
        part = (((distinct >> np.uint64(32)) + (distinct & np.uint64(7)) * np.uint64(0x9E3779B1)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        place = np.full(len(words), -1)
        place[whole] = np.argsort(order, kind="stable")[own]
        levels.append(Level(distinct[order], part[order], place))
    return document, levels


def block_ngrams(docs: DataFrame, parts: int) -> DataFrame:
    """Rows of (n, part, block): the distinct n-grams of a block that one part keeps, and their training counts."""
    def counted(block: pa.Table) -> pa.Table:
        document, levels = read_block(block["text"], parts)
        training = ~block["held_out"].to_numpy()[document]
        rows = []
        for n, level in enumerate(levels, 1):
            counts = np.bincount(level.place[training & (level.place >= 0)], minlength=len(level.ngrams)).astype(np.uint32)
            cuts = np.searchsorted(level.parts, np.arange(parts + 1))
            rows += [(n, part, planes(differences(level.ngrams[a:b])), planes(counts[a:b]))
                     for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        n, part, ngrams, counts = zip(*rows)
        return pa.table({"n": pa.array(n, pa.int32()), "part": pa.array(part, pa.int32()),
                         "block": pa.array([block["block"][0].as_py()] * len(n), pa.int32()),
                         "ngrams": ngrams, "counts": counts})

    return docs.groupBy("block").applyInArrow(counted, "n int, part int, block int, ngrams binary, counts binary")


def answer(slices: pa.Table) -> pa.Table:
    """Add up the counts of one part of the model and give each block those of its n-grams.

    Words get exact counts and longer n-grams the trie's codes.  The first row
    also has the part's training tokens and distinct words.
    """
    first = slices["n"][0].as_py() == 1
    asked = [np.cumsum(from_planes(x.as_py(), np.uint64)) for x in slices["ngrams"]]
    counts = np.concatenate([from_planes(x.as_py(), np.uint32) for x in slices["counts"]])
    distinct, own = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(own, counts).astype(np.int64)
    if first:
        answers = [planes(x) for x in np.split(totals[own], np.cumsum([len(a) for a in asked])[:-1])]
    else:
        with Trie(distinct[totals > 0], totals[totals > 0]) as trie:
            answers = [trie.lookup(a).tobytes() for a in asked]
    rest = [0] * (len(asked) - 1)
    return pa.table({"n": slices["n"], "part": slices["part"], "block": slices["block"], "answers": answers,
                     "tokens": pa.array([int(totals.sum()) * first, *rest], pa.int64()),
                     "distinct": pa.array([int((totals > 0).sum()) * first, *rest], pa.int64())})


def score_texts(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Scores of each row of ``docs`` (``doc_id``, ``text``, ``held_out``), learning from rows that are not held out.

    ``score`` is the log10 probability of the text and its end, ``base_score``
    the one by word counts alone, ``n_tokens`` counts the end too and ``n_known``
    the tokens seen in training.  A null text is empty: only its end counts.
    Repeated rows count, and are scored, once each.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Ids decide on the block, so both passes over the documents form the same ones.
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // BLOCK_BYTES)).cast("int").alias("block"))
    answers = materialize(block_ngrams(docs, parts).groupBy("n", "part").applyInArrow(
        answer, "n int, part int, block int, answers binary, tokens long, distinct long"))
    tokens, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def scored(block: pa.Table, found: pa.Table) -> pa.Table:
        document, levels = read_block(block["text"], parts)
        found = found.sort_by([("n", "ascending"), ("part", "ascending")]).to_pylist()
        shorter = chance = None
        for n, level in enumerate(levels, 1):
            parts_of = [r["answers"] for r in found if r["n"] == n]
            if n == 1:
                counts = np.concatenate([from_planes(a, np.int64) for a in parts_of])[level.place]
                base = chance = (counts + 1) / (tokens + distinct + 1)
                known = counts > 0
            else:
                counts = np.append(decoded(np.frombuffer(b"".join(parts_of), np.uint8)), 0)[level.place]
                context = np.r_[0, shorter[:-1]]
                chance = np.where(level.place >= 0, (counts + PRIOR * chance) / (context + PRIOR), chance)
            shorter = counts
        rows = len(block)
        return pa.table({
            "doc_id": block["doc_id"], "held_out": block["held_out"],
            "n_tokens": np.bincount(document, minlength=rows), "n_known": np.bincount(document[known], minlength=rows),
            "train_tokens": np.full(rows, tokens), "base_score": np.bincount(document, np.log10(base), rows),
            "score": np.bincount(document, np.log10(chance), rows)})

    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all ``documents`` under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs.withColumn("held_out", held_out(F.col("doc_id"), HELD_OUT_OF, HELD_OUT)))
