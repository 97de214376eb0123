"""Which documents a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document lies in the one of ``parts`` parts that is kept from training; its id alone decides."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def about(rows: DataFrame, most: int, per: str | None = None) -> DataFrame:
    """All ``rows``, or about ``most`` of them (of each value of ``per``) if there are more.

    A hash of ``doc_id`` chooses, so a rerun keeps the same rows, and no task
    has to sort or hold them.  ``per`` is a column of few values, such as
    language codes: the count of each is sent to every task.
    """
    keys = [per] if per else []
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    joined = rows.join(F.broadcast(counts), per) if per else rows.withColumn("_rows", F.lit(counts.first()["_rows"]))
    return joined.where(chance * F.col("_rows") < most).drop("_rows")
