"""Phrases whose words occur together far more often than apart, for each language.

Occurrences are kept as relations of position and phrase, sorted by position, for
blocks of texts; the end of a piece of text leaves a position free.  A merge join
of neighbouring positions extends the phrases of a relation by one word.  Equal
phrases are counted over all blocks, and only occurrences of frequent ones stay in
the relation before it is extended again: a phrase is never more frequent than its
parts.

Phrases travel as text, so no two are ever mixed up, packed by block and part of
the phrases.  Rows between blocks and parts grow with the product of their numbers,
as the segments of any shuffle do; on executors with more memory raise
``BLOCK_WORDS`` and ``GROUP_PHRASES`` for very large collections.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import materialize

LONGEST, LEAST_COUNT, LISTED = 4, 30, 2_000
#: A phrase goes if a longer one has so many percent of its occurrences.
CONTAINED_PERCENT = 80
#: Words of a block, about, and phrases that one task counts at a time, at most about.
BLOCK_WORDS, GROUP_PHRASES = 2_000_000, 4_000_000

#: Bytes of UTF-8 text with A-Z in lower case, a tab as a blank and every mark that ends a piece as a full stop.
PIECES = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))

RELATION = "lang string, words long, places binary, phrases binary, texts binary"
ANSWERS = "block long, part int, picked binary, lang string, phrases array<string>, counts array<long>"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers below 2^31, compressed with the like bytes of all numbers side by side."""
    return zstandard.compress(values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def packed_texts(texts: pa.Array) -> bytes:
    """Texts without line ends, at least one, compressed."""
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")
    return zstandard.compress(joined[0].as_buffer(), 1)


def unpacked_texts(data: bytes) -> pa.Array:
    return pc.split_pattern(pa.array([zstandard.decompress(data)], pa.binary()).cast(pa.string()), "\n").values


def occurrences(docs: DataFrame, block_words: int) -> DataFrame:
    """A relation of the single words of each block and language (see ``RELATION``); null texts have none."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[defaultdict[bytes, int], list[np.ndarray]]] = {}
        size = 0

        def blocks() -> Iterator[pa.RecordBatch]:
            for lang, (numbers, texts) in held.items():
                words = sorted(numbers)
                if words == [b"."]:
                    continue
                rank = np.empty(len(words), np.int32)
                rank[[numbers[w] for w in words]] = np.arange(len(words))
                codes = np.concatenate(texts)
                places = np.flatnonzero(codes)
                row = {"lang": lang, "words": len(places), "places": packed(np.diff(places, prepend=0)),
                       "phrases": packed(rank[codes[places]]), "texts": packed_texts(pa.array(words, pa.binary()).cast(pa.string()))}
                yield pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for lang, text in zip(*batch.columns):
                words = (text.as_py() or "").encode().translate(PIECES).replace(b".", b" . ").split()
                numbers, texts = held.setdefault(lang.as_py(), (defaultdict(count(1).__next__, {b".": 0}), []))
                texts.append(np.fromiter(map(numbers.__getitem__, [*words, b"."]), np.int32, len(words) + 1))
                size += len(words)
                if size >= block_words:
                    yield from blocks()
                    held, size = {}, 0
        yield from blocks()

    return docs.select(F.coalesce("lang", F.lit("und")), "text").mapInArrow(found, RELATION)


def extended(row: dict, length: int, parts: int) -> tuple[np.ndarray, np.ndarray, pa.Array, list[np.ndarray]]:
    """The phrases of ``length`` words in a relation of phrases one word shorter (of single words: these).

    Returns places, phrase numbers, the text of each number, and the numbers that fall to each of ``parts``.
    """
    places, phrases, texts = np.cumsum(unpacked(row["places"])), unpacked(row["phrases"]), unpacked_texts(row["texts"])
    hashes = np.fromiter((zlib.crc32(t.as_py().encode()) for t in texts), np.uint64, len(texts))
    if length > 1:
        follow = np.flatnonzero(np.diff(places) == 1)
        pairs, numbers = np.unique(phrases[follow] * np.int64(len(texts)) + phrases[follow + 1], return_inverse=True)
        first, second = pairs // len(texts), pairs % len(texts)
        last_words = texts if length == 2 else pc.replace_substring_regex(texts, "(?s)^.* ", "")
        texts = pc.binary_join_element_wise(texts.take(pa.array(first)), last_words.take(pa.array(second)), " ")
        places, phrases, hashes = places[follow], numbers, hashes[first] * np.uint64(31) + hashes[second]
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return places, phrases, texts, np.split(order, np.searchsorted(part[order], np.arange(1, parts)))


def count_phrases(relation: DataFrame, length: int, parts: int, least: int) -> DataFrame:
    """Phrases of ``length`` words that occur ``least`` times over all blocks, and which of them each block has (see ``ANSWERS``)."""
    def offered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                _, phrases, texts, members = extended(row, length, parts)
                counts = np.bincount(phrases, minlength=len(texts))
                rows = [{"lang": row["lang"], "part": part, "block": row["block"], "texts": packed_texts(texts.take(pa.array(own))),
                         "counts": packed(counts[own])} for part, own in enumerate(members) if len(own)]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("part", pa.int32()), ("block", pa.int64()),
                                                                      ("texts", pa.binary()), ("counts", pa.binary())]))

    answers = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("picked", pa.binary()), ("lang", pa.string()),
                         ("phrases", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])

    def frequent(offers: pa.Table) -> pa.Table:
        texts = [unpacked_texts(t.as_py()) for t in offers["texts"]]
        found = pa.concat_arrays(texts).dictionary_encode()
        numbers = found.indices.to_numpy()
        totals = np.bincount(numbers, np.concatenate([unpacked(c.as_py()) for c in offers["counts"]])).astype(np.int64)
        kept, rows = totals >= least, []
        for block, own in zip(offers["block"].to_pylist(), np.split(numbers, np.cumsum([len(t) for t in texts])[:-1])):
            if len(picked := np.flatnonzero(kept[own])):
                rows.append({"block": block, "part": offers["part"][0].as_py(), "picked": packed(picked)})
        if rows:
            rows.append({"lang": offers["lang"][0].as_py(), "phrases": found.dictionary.filter(pa.array(kept)).to_pylist(),
                         "counts": totals[kept].tolist()})
        return pa.Table.from_pylist(rows, answers)

    return (relation.mapInArrow(offered, "lang string, part int, block long, texts binary, counts binary")
            .groupBy("lang", "part").applyInArrow(frequent, ANSWERS))


def keep_frequent(relation: DataFrame, answers: DataFrame, length: int, parts: int) -> DataFrame:
    """The relation of ``length``-word phrases that ``answers`` name as frequent, from that of phrases one word shorter."""
    schema = pa.schema([("lang", pa.string()), ("words", pa.int64()), ("places", pa.binary()), ("phrases", pa.binary()),
                        ("texts", pa.binary()), ("block", pa.int64())])

    def narrowed(block: pa.Table, named: pa.Table) -> pa.Table:
        if not len(block) or not len(named):
            return schema.empty_table()
        row = block.to_pylist()[0]
        places, phrases, texts, members = extended(row, length, parts)
        kept = np.zeros(len(texts), bool)
        for part, picked in zip(named["part"].to_pylist(), named["picked"].to_pylist()):
            kept[members[part][unpacked(picked)]] = True
        stay = kept[phrases]
        row |= {"places": packed(np.diff(places[stay], prepend=0)), "phrases": packed((np.cumsum(kept) - 1)[phrases[stay]]),
                "texts": packed_texts(texts.filter(pa.array(kept)))}
        return pa.Table.from_pylist([row], schema)

    return relation.groupBy("block").cogroup(answers.where("block is not null").groupBy("block")).applyInArrow(
        narrowed, RELATION + ", block long")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, block_words: int = BLOCK_WORDS,
                     group_phrases: int = GROUP_PHRASES) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``length`` and ``n`` of every phrase of up to ``LONGEST`` words that occurs ``least`` times, and
    the number of all ``words`` of each ``lang``."""
    relation = materialize(occurrences(docs, block_words).withColumn("block", F.monotonically_increasing_id()))
    words = materialize(relation.groupBy("lang").agg(F.sum("words").alias("words")))
    parts = math.ceil((words.agg(F.sum("words")).first()[0] or 1) / group_phrases)
    found = []
    for length in range(1, LONGEST + 1):
        answers = materialize(count_phrases(relation, length, parts, least))
        found.append(answers.where("block is null").select("lang", F.explode(F.arrays_zip("phrases", "counts")).alias("p")).select(
            "lang", F.col("p.phrases").alias("phrase"), F.lit(length).alias("length"), F.col("p.counts").alias("n")))
        if length < LONGEST:
            relation = materialize(keep_frequent(relation, answers, length, parts))
    return reduce(DataFrame.unionByName, found), words


def collocations(docs: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED, **sizes: int) -> DataFrame:
    """The ``listed`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times is cut into two parts that occur ``l`` and ``r``
    times; the score, 2,000,000 a / (l + r) rounded down, is that of its worst cut, the
    earliest of equal ones.  ``n`` counts all words of the language.  Phrases that
    mostly occur within a longer one go.  More occurrences, then the order of UTF-8
    bytes decide between equal scores.  Texts without a language count as ``und``.
    """
    found, words = frequent_phrases(docs, least, **sizes)
    counted = materialize(found)
    own = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(own, start, length), " ")

    size, at = F.col("length"), F.col("cut")
    cuts = (counted.where("length > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), at).alias("left"), part(at + 1, size - at).alias("right")))
    scored = (cuts.join(counted.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(counted.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")))
    inner = (counted.where("length > 2").withColumn("cut", F.explode(F.sequence(F.lit(2), size - 1)))
             .select("lang", "n", F.explode(F.transform(F.sequence(F.lit(1), size - at + 1), lambda i: part(i, at))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
            .join(words.withColumnRenamed("words", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of each language over all ``documents``."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
