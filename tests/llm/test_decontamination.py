import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shoplake.llm.decontamination import BLOCK_RADIUS, RADIUS, SIMILARITY, blocks, find_leaks, near_values


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def plain_leaks(docs, items):
    """Best similarity of each document and item over all windows of the item's length."""
    found = {}
    for d, text in docs:
        words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        for i, item in items:
            own = [w for w in re.split(r"[\W_]+", (item or "").lower()) if w]
            if not own or not words:
                continue
            a, best = shingles(own), 0
            for start in range(1 - len(own), len(words)):
                b = shingles(words[max(start, 0):start + len(own)])
                best = max(best, (a & b).total() / (a | b).total())
            if best >= SIMILARITY:
                found[d, i] = best
    return found


def test_finds_what_comparing_every_window_finds(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(20, 70)))) for i in range(12)]
    items += [(50, None), (51, " . "), (52, "just three words"), (53, "again " * 30)]
    docs = [(-1, None), (-2, ""), (-3, "Just three, words!"), (-4, "again " * 200), (-5, items[0][1].upper()), (-6, "w1")]
    docs += [(-7, "w5 w6 these are JUST three; words, among w7 others"), (-8, "just three other words")]
    for d in range(80):
        own = rng.choices(words, k=rng.randrange(5, 200))
        passage = rng.choice(items[:12])[1].split()
        for _ in range(rng.randrange(3)):  # made-up edits: a word changed, dropped or added
            at = rng.randrange(len(passage))
            passage[at:at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
        at = rng.randrange(len(own))
        docs.append((d, " ".join(own[:at] + passage + own[at:])))
    table = spark.createDataFrame(docs + docs[-1:], "doc_id long, text string").selectExpr("*", "text as words", "1 as start")
    found = {(r["doc_id"], r["item_id"]): r["similarity"]
             for r in find_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = plain_leaks(docs, items)
    assert set(found) == set(want) and len(want) > 40
    # Only windows where a shingle lines up with the item are tried, so a better one in between may be missed.
    assert all(SIMILARITY <= found[k] <= want[k] + 1e-9 for k in want)
    assert sum(abs(found[k] - want[k]) < 1e-9 for k in want) > 0.9 * len(want)


def test_odd_and_missing_tables(spark, odd_documents, no_documents):
    items = odd_documents.selectExpr("doc_id as item_id", "text")
    found = find_leaks(odd_documents, items).where("doc_id = item_id and similarity = 1").select("doc_id").distinct()
    has_words = odd_documents.where("doc_id is not null and text rlike '[\\\\p{L}\\\\p{N}]'").select("doc_id").distinct()
    assert found.count() == has_words.count()
    assert find_leaks(no_documents, items).isEmpty() and find_leaks(odd_documents, items.limit(0)).isEmpty()


def test_blocks_find_all_fingerprints_within_the_radius_and_few_others(spark):
    rng = random.Random(8)
    pairs = []
    for k in range(600):
        a, flips = rng.getrandbits(64), rng.sample(range(64), RADIUS) if k < 300 else rng.sample(range(64), 32)
        b = a ^ sum(1 << f for f in flips)
        pairs.append((k, *(x - (1 << 64) if x >> 63 else x for x in (a, b))))
    table = spark.createDataFrame(pairs, "k long, a long, b long")
    items = table.select(F.col("k").alias("item"), F.posexplode(blocks(F.col("a"))).alias("block", "own")) \
        .select("item", "block", F.explode(near_values(F.col("own"))).alias("value"))
    windows = table.select("k", F.posexplode(blocks(F.col("b"))).alias("block", "value"))
    met = {(r["item"], r["k"]) for r in items.join(windows, ["block", "value"]).select("item", "k").distinct().collect()}
    assert all((k, k) in met for k in range(300)) and BLOCK_RADIUS == 3
    assert len(met) < 0.06 * 600 * 600
