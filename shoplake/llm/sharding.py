"""Split a collection into shards of nearly equal bytes, copies of a text always together.

Texts are put in order by a hash and gathered into a fixed number of small
atomic groups, so the group sizes fit in one array however many documents there
are.  A binary search then finds the smallest capacity with which the ordered
groups can be cut into the wanted number of shards.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import materialize

#: Atomic groups are the values of this many leading bits of a text's hash: 2 MB of sizes at most.
GROUP_BITS = 18


def group_of(text: Column) -> Column:
    """The atomic group of a text; null counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - GROUP_BITS).cast("int")


def size_of(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def cut_evenly(sizes: np.ndarray, shards: int) -> list[int]:
    """Places in an ordered array of sizes where the shards after the first one begin.

    The largest shard is as small as any cut into ``shards`` runs allows.
    Shards beyond the last group stay empty.
    """
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0

    def cuts(capacity: int) -> list[int]:
        found, filled = [], 0
        for _ in range(shards):
            cut = int(np.searchsorted(ends, filled + capacity, side="right"))
            found.append(cut)
            filled = int(ends[cut - 1]) if cut else 0
        return found

    low, high = max(-(-total // shards), int(sizes.max(initial=0))), total
    while low < high:
        middle = (low + high) // 2
        if cuts(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return cuts(low)[:-1]


def plan_shards(sized: DataFrame, shards: int) -> list[int]:
    """The first group of each shard but the first, from rows with ``text_group`` and ``size``."""
    found = sized.groupBy("text_group").agg(F.sum("size").alias("size")).toPandas()
    sizes = np.zeros(1 << GROUP_BITS, np.int64)
    sizes[found["text_group"].to_numpy(np.int64)] = found["size"].to_numpy(np.int64)
    return cut_evenly(sizes, shards)


def shard_of(group: Column, cuts: list[int]) -> Column:
    """The shard of an atomic group under a plan."""
    return reduce(lambda a, b: a + b, [(group >= cut).cast("int") for cut in cuts], F.lit(0))


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write whole documents as Parquet, one ``shard=N`` folder per shard."""
    sized = docs.select(group_of(F.col("text")).alias("text_group"), size_of(F.col("text")).alias("size"))
    cuts = plan_shards(sized, shards)
    docs.withColumn("shard", shard_of(group_of(F.col("text")), cuts)).write.partitionBy("shard").parquet(path)


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, in order of ``doc_id``.

    Rows are dealt over tasks in ranges and numbered inside each; what comes
    before a task's first row of a shard is added from one count per task and
    shard.  No task ever holds a whole shard.
    """
    order = ["shard", "doc_id", "size", "text_crc32"]
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id())
                         .withColumn("task", F.spark_partition_id()))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("shard", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
            .select("shard", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    # One row per task and shard that meet: fewer than tasks plus shards.
    return placed.join(F.broadcast(runs), ["shard", "task"]).withColumn("slot", F.col("place") + F.col("shift"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document with its shard and its slot there.

    Null and empty texts have size 1 and share a group.  Repeated rows get a
    slot each.  ``law`` is ``bytes``: shards hold nearly equal bytes, and
    ``grown_shard`` is therefore null.  Only ``doc_id`` and ``text`` are read.
    """
    text = F.col("text")
    rows = materialize(docs.select(
        "doc_id", size_of(text).alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        group_of(text).alias("text_group")))
    rows = rows.withColumn("shard", shard_of(F.col("text_group"), plan_shards(rows, shards)))
    return with_slots(rows.drop("text_group")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal bytes."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
