"""Language of whole texts: known words first, ever shorter character n-grams for the others.

A word seen in training counts with its log frequency in each language.  An
unseen word counts with the mean over its longest character n-grams that were
seen, so endings and letter pairs still tell languages apart.

The model is fitted by one task on a bounded number of texts per language and keeps
every term of these, so it can be sent to every task.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.samples import about, held_out

#: Texts per language that the model learns from, about, where there are more.
TRAINING_ROWS = 4_000
NGRAM_SIZES = (5, 4, 3, 2, 1)
UNDETERMINED = "und"
HELD_OUT_OF, HELD_OUT = 5, 0

WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """``terms`` has on each line a word, or an n-gram after its size; ``log_frequencies`` a row for each, a column per language."""

    languages: list[str]
    terms: bytes
    log_frequencies: np.ndarray

    @cached_property
    def places(self) -> dict[str, int]:
        """The row of each term, made once in each process that predicts."""
        return {term: row for row, term in enumerate(self.terms.decode().split("\n"))}

    def evidence(self, words: list[str]) -> tuple[list[int], list[float]]:
        """Rows of the model that speak for a text, and their weights; each word weighs one in all."""
        rows, weights, places = [], [], self.places
        for word in words:
            if (row := places.get(word)) is not None:
                rows.append(row)
                weights.append(1.0)
                continue
            for n in NGRAM_SIZES:
                seen = [r for gram in ngrams(word, n) if (r := places.get(gram)) is not None]
                if seen:
                    rows += seen
                    weights += [1 / len(seen)] * len(seen)
                    break
        return rows, weights

    def predict(self, text: str | None) -> tuple[str, float]:
        """Likeliest language and its probability, all languages being as likely beforehand.

        A text without a letter is ``und`` with probability 0.  Ties go to the
        language that comes first in the alphabet.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        rows, weights = self.evidence(WORD.findall(text.lower()))
        scores = np.array(weights) @ self.log_frequencies[rows] if rows else np.zeros(len(self.languages))
        chances = np.exp(scores - scores.max())
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best] / chances.sum())


def ngrams(word: str, n: int) -> Iterator[str]:
    """The character n-grams of a word with its ends marked, each after its size."""
    marked = f"^{word}$"
    return (f"{n}{marked[i:i + n]}" for i in range(len(marked) - n + 1))


def fitted(words: dict[str, Counter[str]]) -> LanguageModel:
    """The model of the given word counts by language; words and n-grams of each size are shares of their own kind."""
    languages, terms, frequencies = sorted(words), [], []
    for n in (None, *NGRAM_SIZES):
        rows: defaultdict[str, int] = defaultdict(lambda: len(rows))
        counts = []
        for column, lang in enumerate(languages):
            found = words[lang]
            if n:
                found = Counter()
                for word, count in words[lang].items():
                    for gram in ngrams(word, n):
                        found[gram] += count
            counts.append((np.fromiter(map(rows.__getitem__, found), np.int64, len(found)), np.fromiter(found.values(), np.float64)))
        table = np.zeros((len(rows), len(languages)))
        for column, (places, values) in enumerate(counts):
            table[places, column] = values
        terms += rows
        frequencies.append(np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * (len(table) + 1))).astype(np.float32))
    return LanguageModel(languages, "\n".join(terms).encode(), np.vstack(frequencies))


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are left out."""
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: defaultdict[str, Counter[str]] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(*batch.columns):
                words[lang.as_py()].update(WORD.findall(text.as_py().lower()))
        model = fitted(words)
        yield pa.record_batch([pa.array([model.languages], pa.list_(pa.string())), pa.array([model.terms]),
                               pa.array([model.log_frequencies.tobytes()])], ["languages", "terms", "log_frequencies"])

    model = (about(known, TRAINING_ROWS, per="lang").select("lang", "text").repartition(1)
             .mapInArrow(fit, "languages array<string>, terms binary, log_frequencies binary").first())
    if model is None:  # Spark runs no task over nothing
        return fitted({})
    languages = list(model["languages"])
    frequencies = np.frombuffer(model["log_frequencies"], np.float32).reshape(-1, max(len(languages), 1))
    return LanguageModel(languages, bytes(model["terms"]), frequencies)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` added; input columns of these names are replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predicted(texts):
        import pandas as pd

        return pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang_pred", "lang_score"])

    return (docs.withColumn("_language", predicted("text"))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "lang_score": F.col("_language.lang_score")})
            .drop("_language"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kept_out = held_out(F.col("doc_id"), HELD_OUT_OF, HELD_OUT)
    model = fit_languages(docs.where(~kept_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", kept_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
