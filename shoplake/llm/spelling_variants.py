"""Words that are probably misspellings or variants of a much more frequent word.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Such a change moves the letter counts of a word by a squared distance
of at most two.  So words are put into blocks of equal length whose letter counts
also agree roughly, every two blocks that can hold near words are compared by one
matrix product of their letter counts, and only pairs within that distance are
compared letter by letter.

No block holds more than ``BLOCK_CHARACTERS``: those of frequent shapes are split,
and each part meets the parts of all neighbouring blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialize

#: Fewest characters of a word, and fewest occurrences.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word is a form of a near word that is so many times as frequent.
TIMES = 5
#: Characters of all words in a block, about.
BLOCK_CHARACTERS = 1 << 15
#: Letters are counted in 32 bins; bins with the same last two bits make up one of the four counts that choose a block.
BINS, PARTS = 32, 4
#: Distinct words that a task gathers before it sends their counts.
GATHERED_WORDS = 200_000

#: Latin-1 letters as they are but for A-Z, which become a-z; anything else a blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` over all texts: runs of Latin letters with A-Z in lower case; null texts have none."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: Counter[bytes] = Counter()

        def sent() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in gathered]
            return pa.record_batch([pa.array(words, pa.string()), pa.array(gathered.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                gathered.update((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(gathered) >= GATHERED_WORDS:
                    yield sent()
                    gathered.clear()
        yield sent()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shape(word: Column) -> Column:
    """How many letters of a word fall into each of the ``PARTS`` groups; their sum is its length."""
    groups = F.transform(F.split(word, ""), lambda c: F.pmod(F.ascii(c), F.lit(PARTS)))
    return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda g: F.size(F.filter(groups, lambda own: own == g)))


def neighbours(own: Column) -> Column:
    """The shapes that one change can lead to, each pair of shapes listed from one side only: equal, one more, one moved."""
    def moved(up: int, down: int | None = None) -> Column:
        return F.array(*[own[g] + int(g == up) - int(g == down) for g in range(PARTS)])

    return F.array(own, *[moved(g) for g in range(PARTS)],
                   *[moved(up, down) for up in range(PARTS) for down in range(up)])


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Counts of the letters in each row of ``codes``, in ``BINS`` bins."""
    counts = np.zeros((len(codes), BINS), np.float32)
    for column in codes.T:
        counts[np.arange(len(codes)), column % BINS] += 1
    return counts


def one_change(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether exactly one change turns each row of ``short`` into that of ``long``, which has as many letters or one more."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    width = short.shape[1]
    differs, shifted = short != long[:, :width], short != long[:, 1:]
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    last = np.where(shifted.any(axis=1), width - 1 - shifted[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_pairs(left: list[str], right: list[str], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of all near words in two blocks; those of a block have one length, on the right perhaps one letter more.

    ``same``: both are one block, of which each pair counts once.
    """
    codes = [np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1) for words in (left, right)]
    counts = [letter_counts(c) for c in codes]
    norms = [np.einsum("ij,ij->i", c, c) for c in counts]
    found = []
    for start in range(0, len(left), 512):
        rows = slice(start, start + 512)
        distances = norms[0][rows, None] + norms[1] - 2 * (counts[0][rows] @ counts[1].T)
        a, b = np.nonzero(distances <= 2)
        a += start
        if same:
            a, b = a[a < b], b[a < b]
        close = np.concatenate([one_change(codes[0][a[i:i + 65_536]], codes[1][b[i:i + 65_536]])
                                for i in range(0, len(a), 65_536)] or [np.empty(0, bool)])
        found.append((a[close], b[close]))
    return tuple(np.concatenate(side) for side in zip(*found))


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks and word with a near one in it: how many there are, and the most frequent of them."""
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            words, counts = row["words"] + row["other_words"], np.array(row["counts"] + row["other_counts"])
            a, b = near_pairs(row["words"], row["other_words"], row["block"] == row["other_block"])
            b = b + len(row["words"])
            if not len(a):
                continue
            word, near = np.append(a, b), np.append(b, a)
            # The most frequent near word comes first, of equal ones the first in code-point order.
            place = np.empty(len(words), np.int64)
            place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
            order = np.lexsort((place[near], -counts[near], word))
            own, starts, n_near = np.unique(word[order], return_index=True, return_counts=True)
            best = near[order][starts]
            yield pa.record_batch([pa.array([words[i] for i in own]), pa.array(n_near, pa.int64()),
                                   pa.array([words[i] for i in best]), pa.array(counts[best], pa.int64())],
                                  ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` that has near ones among all ``words`` (``word``, ``n``): their number ``n_near``, and ``form``, the
    most frequent of them, with its ``form_n``; of equally frequent ones the first in code-point order."""
    shaped = materialize(words.select("word", "n", shape(F.col("word")).alias("shape"), F.length("word").alias("length")))
    parts = shaped.groupBy("shape").agg(F.ceil(F.sum("length") / BLOCK_CHARACTERS).alias("parts"))
    blocks = materialize(shaped.join(parts, "shape")
                         .groupBy("shape", F.pmod(F.xxhash64("word"), "parts").alias("part"))
                         .agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))
                         .withColumn("block", F.monotonically_increasing_id()))
    ids = blocks.select("block", "shape")
    others = ids.select(F.col("shape").alias("near_shape"), F.col("block").alias("other_block"))
    pairs = (ids.select("block", "shape", F.explode(neighbours(F.col("shape"))).alias("near_shape")).join(others, "near_shape")
             .where("shape <> near_shape or block <= other_block").select("block", "other_block"))
    rows = blocks.select("block", "words", "counts")
    renamed = rows.toDF("other_block", "other_words", "other_counts")
    found = pairs.join(rows, "block").join(renamed, "other_block").mapInArrow(
        compared, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def group_variants(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` of every row with ``n_near``, ``form`` and ``form_n`` if a near word is frequent enough, and ``root``.

    Following the forms from a word leads to its ``root``; a word without a form
    is its own.  Each form is ``TIMES`` as frequent as the word, so paths are short.
    """
    stored = materialize(words)
    is_form = F.col("form_n") >= TIMES * F.col("n")
    found = materialize(stored.join(near_words(stored), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n")))
    steps = math.log(max(found.agg(F.max("n")).first()[0] or 1, 2), TIMES) + 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):  # each time the paths known so far double
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def document_spellings(docs: DataFrame) -> DataFrame:
    """Variants among the longer words of all texts in ``docs`` that are not too rare to tell."""
    return group_variants(count_words(docs).where((F.length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT)))
