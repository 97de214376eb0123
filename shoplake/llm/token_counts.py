"""Token counts of a collection for every context limit, from an exact histogram of document lengths.

Documents are encoded once and reduced to one row per distinct length, so
everything after the encoding works on a table that is tiny beside the texts.
Running sums over that table answer, for any context limit, how many documents
fit, how many tokens they hold and how many tokens remain when longer ones are
cut at the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.encoding import encoder, vocabulary_file
from shoplake.session import materialize

#: Lengths per span of the two-step running sum; no task sorts more rows than this or the number of spans.
SPAN = 256


def encoded_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document with its ``n_tokens``; a null or empty text has none."""
    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = encoder(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"n_tokens": [len(ids(t)) for t in batch["text"]]}, dtype="int64")

    return docs.select("text").mapInPandas(lengths, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents per distinct length with sums over all shorter and longer ones.

    Columns: ``n_tokens``; ``documents`` of exactly that length;
    ``documents_at_most`` and ``tokens_at_most`` (that length or shorter);
    ``documents_longer`` and ``tokens_longer``; ``truncated_tokens``, what is
    left when every document is cut at ``n_tokens``; and ``quantile``, the share
    of documents of at most that length.  No documents give no rows.
    """
    # Stored, as two branches read it: each would encode all texts.
    counts = (materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")))
              .withColumn("span", F.expr(f"n_tokens div {SPAN}"))
              .withColumn("tokens", F.col("n_tokens") * F.col("documents")))
    after = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = counts.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    spans = spans.select("span", *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in "dt"),
                         *(F.sum(c).over(whole).alias(f"{c}_all") for c in "dt"))
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = (counts.join(spans, "span")
            .withColumn("documents_longer",
                        F.col("d_after") + F.coalesce(F.sum("documents").over(longer), F.lit(0)))
            .withColumn("tokens_longer", F.col("t_after") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))))
    return sums.select(
        "n_tokens", "documents",
        (F.col("d_all") - F.col("documents_longer")).alias("documents_at_most"),
        (F.col("t_all") - F.col("tokens_longer")).alias("tokens_at_most"),
        "documents_longer", "tokens_longer",
        (F.col("t_all") - F.col("tokens_longer") + F.col("n_tokens") * F.col("documents_longer"))
        .alias("truncated_tokens"),
        ((F.col("d_all") - F.col("documents_longer")) / F.col("d_all")).alias("quantile"))


def tokens_within(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: documents that fit, and tokens left when all are cut at the limit.

    Limits below the shortest document cut every document; limits need not
    occur as a length.
    """
    per_limit = [F.struct(
        F.lit(int(x)).cast("long").alias("context_limit"),
        F.coalesce(F.sum(F.when(F.col("n_tokens") <= x, F.col("documents"))), F.lit(0)).alias("documents_within"),
        F.coalesce(F.sum(F.least("n_tokens", F.lit(x)) * F.col("documents")), F.lit(0)).alias("truncated_tokens"))
        for x in sorted(set(limits))]
    return histogram.agg(F.array(*per_limit).alias("a")).select(F.inline("a"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def token_length_histogram(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The length histogram of ``documents`` with its running sums, one row per distinct length."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return length_histogram(encoded_lengths(docs, vocabulary or vocabulary_file()))
