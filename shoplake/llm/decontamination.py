"""Find passages of benchmark items in documents, with DataFrame functions only.

1. Documents and items become arrays of word hashes.  A five-word shingle that
   a document shares with an item says where the item could lie in it: there a
   window as long as the item is cut out.  A window as similar as asked shares
   most of its shingles, so none is missed.  An item of fewer words is looked
   for as a run of just these words.
2. Windows and items get SimHash fingerprints, cut into four blocks of 16 bits.
   Two fingerprints within the radius differ in few bits of some block.  Each
   item lists all values so near to its blocks, and an ordinary join of them
   with the windows' blocks finds every pair within the radius.
3. Pairs within the radius are verified by the exact similarity of their
   shingles, each weighted by how often it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Most differing bits of 64.  Texts of similarity 0.8 differ in 10 bits on average.
RADIUS = 15
BLOCK_BITS = 16
#: Fingerprints within ``RADIUS`` differ in at most this many bits of some block.
BLOCK_RADIUS = RADIUS * BLOCK_BITS // 64
#: Tables of a few numbers a row are sent to every task up to this many rows (about 32 MB), else shuffled.
SENT_ROWS = 1_000_000


def word_codes(text: Column) -> Column:
    """Hashes of the words of a text, in lower case and without punctuation; none for null."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(codes: Column) -> Column:
    """Hashes of all runs of five words; fewer words are one shingle."""
    return F.when(F.size(codes) < SHINGLE_WORDS, F.array(F.xxhash64(codes))).otherwise(word_runs(codes, SHINGLE_WORDS))


def word_runs(codes: Column, words: int) -> Column:
    """Hashes of all runs of so many words; none in shorter texts."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(codes) - (words - 1), F.lit(1))),
                       lambda i: F.xxhash64(F.slice(codes, i, words)))
    return F.when(F.size(codes) >= words, runs).otherwise(F.array().cast("array<bigint>"))


def simhash(hashes: Column) -> Column:
    """The 64 bits that are set in over half the hashes."""
    def bit(b: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(0)

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"),
                       lambda found, x: found.bitwiseOR(x))


def numbered(hashes: Column) -> Column:
    """The shingles with their repeats told apart, so that sets of them count repeats."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, i - F.array_position(hashes, h)))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all shingles of two numbered arrays, repeats included."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def blocks(fingerprint: Column) -> Column:
    """The fingerprint in blocks of ``BLOCK_BITS``."""
    return F.array(*[F.shiftrightunsigned(fingerprint, at).bitwiseAND((1 << BLOCK_BITS) - 1)
                     for at in range(0, 64, BLOCK_BITS)])


def near_values(block: Column) -> Column:
    """All values of a block that differ in at most ``BLOCK_RADIUS`` bits, itself included."""
    changes = F.filter(F.sequence(F.lit(0).cast("long"), F.lit((1 << BLOCK_BITS) - 1).cast("long")),
                       lambda change: F.bit_count(change) <= BLOCK_RADIUS)
    return F.transform(changes, lambda change: block.bitwiseXOR(change))


def sent_if_small(table: DataFrame) -> DataFrame:
    """A stored table of a few numbers a row, marked for broadcasting if it has at most ``SENT_ROWS`` rows."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def item_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (word place) and ``codes`` of every window where an item could lie."""
    anchors = sent_if_small(materialize(
        items.select(F.size("codes").alias("words"), F.posexplode(shingles(F.col("codes"))).alias("at", "shingle"))
        .distinct()))
    coded = docs.select("doc_id", word_codes(F.col("text")).alias("codes")).where(F.size("codes") > 0)
    short = [r["words"] for r in anchors.where(F.col("words") < SHINGLE_WORDS).select("words").distinct().collect()]
    runs = [coded.select("doc_id", F.posexplode(word_runs(F.col("codes"), n)).alias("place", "shingle")) for n in short]
    starts = (reduce(DataFrame.unionByName, runs, coded.select(
                  "doc_id", F.posexplode(shingles(F.col("codes"))).alias("place", "shingle")))
              .join(anchors, "shingle").select("doc_id", (F.col("place") - F.col("at")).alias("start"), "words"))
    starts = materialize(starts.distinct())
    held = sent_if_small(materialize(starts.groupBy("doc_id").agg(F.count("*").alias("n"))).select("doc_id"))
    coded = (docs.select("doc_id", "text").join(held, "doc_id", "left_semi")
             .select("doc_id", word_codes(F.col("text")).alias("codes")))
    first = F.greatest("start", F.lit(0))
    length = F.col("start") + F.col("words") - first
    return coded.join(sent_if_small(starts), "doc_id").select(
        "doc_id", first.alias("start"), "words", F.slice("codes", first + 1, length).alias("codes"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start_word`` and ``similarity`` of each benchmark item found in a document.

    An item found several times in a document is reported where it is most
    similar, first place on ties.  Null and blank texts and items hold
    nothing.  An item of under five words is found wherever just these words
    follow each other, which common words often do.  Repeated rows of a document count once; rows
    without a ``doc_id`` are not reported.  Other columns are not read.
    """
    items = materialize(benchmark.select("item_id", word_codes(F.col("text")).alias("codes")).where(F.size("codes") > 0))

    def hashed(table: DataFrame) -> DataFrame:
        return (table.withColumn("hashes", F.array_sort(shingles(F.col("codes")))).drop("codes")
                .withColumn("print", simhash(F.col("hashes"))).withColumn("hashes", numbered(F.col("hashes")))
                .withColumn("blocks", blocks(F.col("print"))))

    windows = materialize(hashed(item_windows(docs, items)))
    known = materialize(hashed(items.withColumn("words", F.size("codes"))).select(
        F.monotonically_increasing_id().alias("item"), "item_id", F.col("hashes").alias("item_hashes"), "words",
        F.col("print").alias("item_print")))
    index = (known.select("item", "words", "item_print", F.posexplode(blocks(F.col("item_print"))).alias("block", "own"))
             .withColumn("value", F.explode(near_values(F.col("own")))).drop("own"))

    def first_near_block(a: Column, b: Column) -> Column:
        return F.array_position(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= BLOCK_RADIUS), True) - 1

    near = (windows.select("*", F.posexplode("blocks").alias("block", "value"))
            .join(index, ["words", "block", "value"])
            # A pair that is near in several blocks counts at the first one.
            .where(first_near_block(F.col("blocks"), blocks(F.col("item_print"))) == F.col("block"))
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .join(known.select("item", "item_id", "item_hashes"), "item")
            .withColumn("similarity", weighted_similarity(F.col("hashes"), F.col("item_hashes")))
            .where(F.col("similarity") >= SIMILARITY))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("place"))).alias("best")
    return near.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.place")).alias("start_word"), "best.similarity")


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every item of ``benchmark`` that lies in one of the ``documents``."""
    return find_leaks(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")))
