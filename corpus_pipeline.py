"""Prepare a document collection for training: filter, deduplicate, decontaminate and pack it.

Each stage takes the documents that the stage before kept, and its result is
stored as Parquet before the next one starts.  All stages but the last return
the columns of the documents they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import decontamination, language_id, packing, simhash_duplicates, toxicity
from shoplake.llm.decontamination import sent_if_small
from shoplake.llm.encoding import vocabulary_file
from shoplake.session import materialize, run_folder

#: Least probability of the likeliest language.
LANGUAGE_CERTAINTY = 0.5
#: Column that tells documents apart while near copies are looked for.
ROW_KEY = "_id_and_text"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, learned from ``labels``, does not call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity(toxicity.training_rows(docs, labels))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < toxicity.THRESHOLD).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; null texts and texts without letters go."""
    found = language_id.identify_languages(docs, language_id.fit_languages(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= LANGUAGE_CERTAINTY)
    return found.where(known).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, once if its row is repeated.

    Id and text together tell documents apart, so those without an id and
    different texts under one id each count.
    """
    keyed = docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))
    found = simhash_duplicates.near_duplicates(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), shingle_words=4, radius=4)
    kept = materialize(found.where("doc_id = component_id").groupBy(F.col("doc_id").alias(ROW_KEY)).agg(F.count("*").alias("rows")))
    once, repeated = (keyed.join(sent_if_small(kept.where(rows)).select(ROW_KEY), ROW_KEY, "left_semi")
                      for rows in ("rows = 1", "rows > 1"))
    return once.unionByName(repeated.dropDuplicates([ROW_KEY])).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaking = sent_if_small(materialize(leaks.select("doc_id").distinct()))
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, packed into windows of 2048 tokens."""
    return packing.pack(docs, vocabulary_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
