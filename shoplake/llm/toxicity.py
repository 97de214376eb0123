"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram that a text holds counts once, scaled by its naive Bayes log-count
ratio: how much likelier toxic texts are to hold it than others.  A logistic
regression over the scaled n-grams gives the probability.  The ratio of a rare
n-gram, which could be chance, is shrunk but never dropped: most insults are rare.

The classifier is fitted on a bounded sample of labelled texts (``TRAINING_ROWS``),
so one task can hold their n-grams and fit it; its weights are one array of 4 MB,
whatever the size of the collection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.samples import about, held_out

NGRAM_SIZES = (4, 5, 6)
HASH_BITS = 20
#: Labelled texts that the classifier learns from, about, where there are more.
TRAINING_ROWS = 10_000
#: The hashes are kept in bands that agree in all but the last 16 bits, so two bytes tell an n-gram.
BAND_BITS = 16
#: A log-count ratio so many standard errors away from zero is halved; surer ones are shrunk less.
DOUBT = 2.0
#: Weight of the squared weights in the regression.
PENALTY = 1.0
THRESHOLD = 0.3
HELD_OUT_OF, HELD_OUT = 4, 2


def ngrams(text: str | None) -> np.ndarray:
    """Hashes of all character n-grams of a text in lower case, its ends marked by blanks."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found, hashed = [], codes
    for n in range(2, max(NGRAM_SIZES) + 1):
        hashed = hashed[:-1] * np.uint32(0x01000193) + codes[n - 1:]
        if n in NGRAM_SIZES:
            found.append((hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS))
        if len(hashed) < 2:
            break
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass
class ToxicityModel:
    """Weights by n-gram hash; ``bias`` alone scores a text without a known n-gram."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; null and empty texts get the one of a text without evidence."""
        held = ngrams(text)
        held = np.unique(held[self.weights[held] != 0])
        return float(1 / (1 + np.exp(-self.bias - self.weights[held].sum(dtype=np.float64))))


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log ratio of the shares of toxic and clean texts that hold each n-gram, the nearer to 0 the likelier it is chance.

    Every n-gram is taken to be in two more texts, toxic in the proportion of all texts.
    """
    more = 2 * n_toxic / (n_toxic + n_clean)
    toxic, clean = toxic + more, clean + 2 - more
    ratio = np.log(toxic / (n_toxic + more)) - np.log(clean / (n_clean + 2 - more))
    return ratio ** 3 / (ratio ** 2 + DOUBT ** 2 * (1 / toxic + 1 / clean))


def minimize(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int = 60,
             memory: int = 4, tolerance: float = 1e-5) -> np.ndarray:
    """Where a smooth convex ``loss``, which also returns its slope, is least, by L-BFGS steps from ``x``."""
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(steps):
        move, shares = -slope, []
        for moved, bent, scale in reversed(past):
            shares.append(scale * (moved @ move))
            move -= shares[-1] * bent
        move /= past[-1][2] * (past[-1][1] @ past[-1][1]) if past else max(np.linalg.norm(slope), 1e-12)
        for (moved, bent, scale), share in zip(past, reversed(shares)):
            move += (share - scale * (bent @ move)) * moved
        length, fall = 1.0, slope @ move
        new_value, new_slope = loss(x + move)
        while new_value > value + 1e-4 * length * fall and length > 1e-6:
            length /= 2
            new_value, new_slope = loss(x + np.float32(length) * move)
        if new_value >= value:
            break
        moved, bent = np.float32(length) * move, new_slope - slope
        if moved @ bent > 0:
            past = [*past, (moved, bent, 1 / (moved @ bent))][-memory:]
        done = value - new_value < tolerance * value
        x, value, slope = x + moved, new_value, new_slope
        if done:
            break
    return x


def held_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a few hundred texts and each band: the distinct n-grams of one text after another, how many each has, and the labels."""
    for batch in batches:
        for start in range(0, len(batch), 200):
            part = batch.slice(start, 200)
            own = [np.unique(ngrams(t.as_py())) for t in part.column(0)]
            held, text = np.concatenate(own), np.repeat(np.arange(len(own)), [len(o) for o in own])
            bands = [held >> BAND_BITS == band for band in range(1 << HASH_BITS - BAND_BITS)]
            yield pa.record_batch([pa.array([[held[b].astype(np.uint16).tobytes() for b in bands]]),
                                   pa.array([[np.bincount(text[b], minlength=len(own)).astype(np.int32).tobytes() for b in bands]]),
                                   pa.array([np.array(part.column(1), np.int8).tobytes()])], ["ngrams", "sizes", "toxic"])


def fitted(ngrams: list[np.ndarray], sizes: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """The classifier learned from texts of both kinds, whose n-grams are given by band."""
    n, width = len(toxic), 1 << BAND_BITS
    n_toxic = int(toxic.sum())
    counts = [np.stack([np.bincount(own[np.repeat(toxic == label, each)], minlength=width) for label in (1, 0)])
              for own, each in zip(ngrams, sizes)]
    ratios = log_count_ratios(*np.hstack(counts), n_toxic, n - n_toxic).astype(np.float32)
    ratios[np.hstack(counts).sum(axis=0) == 0] = 0

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean ridge-penalised logistic loss of the weights and, last, the bias; and its slope."""
        weights, margin = x[:-1] * ratios, np.full(n, float(x[-1]))
        for band, (own, each) in enumerate(zip(ngrams, sizes)):
            held = np.append(weights[band * width:(band + 1) * width][own], np.float32(0))
            margin += np.where(each > 0, np.add.reduceat(held, np.cumsum(each) - each, dtype=np.float64), 0)
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic
        slope = np.concatenate([np.bincount(own, np.repeat(error.astype(np.float32), each), width) for own, each in zip(ngrams, sizes)])
        slope = np.append(ratios * slope + PENALTY * x[:-1], error.sum()) / n
        total = (np.logaddexp(0, margin) - toxic * margin).sum() + 0.5 * PENALTY * float(x[:-1] @ x[:-1])
        return float(total) / n, slope.astype(np.float32)

    start = np.zeros(len(ratios) + 1, np.float32)
    start[-1] = np.log(n_toxic / (n - n_toxic))
    found = minimize(loss, start)
    return ToxicityModel(found[:-1] * ratios, float(found[-1]))


def fit_toxicity(labelled: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of about ``rows`` rows with a label, or all if there are fewer.

    Without rows of both kinds every text gets the share of toxic rows, or 0
    without any.
    """
    known = labelled.where("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int"))
    sample = (about(known, rows).select("text", "toxic")
              .mapInArrow(held_ngrams, "ngrams array<binary>, sizes array<binary>, toxic binary"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = 1 << HASH_BITS - BAND_BITS
        own, each, toxic = [[] for _ in range(bands)], [[] for _ in range(bands)], [np.empty(0, np.int8)]
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                toxic.append(np.frombuffer(row["toxic"], np.int8))
                for band in range(bands):
                    own[band].append(np.frombuffer(row["ngrams"][band], np.uint16))
                    each[band].append(np.frombuffer(row["sizes"][band], np.int32))
        labels = np.concatenate(toxic)
        if labels.any() and not labels.all():
            for band in range(bands):  # one at a time, so that no more than one is held twice
                own[band], each[band] = np.concatenate(own[band]), np.concatenate(each[band])
            model = fitted(own, each, labels)
        else:
            model = ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), 50.0 if labels.any() else -50.0)
        yield pa.record_batch([pa.array([model.weights.astype(np.float32).tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    model = sample.repartition(1).mapInArrow(fit, "weights binary, bias double").first()
    if model is None:  # Spark runs no task over nothing
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), -50.0)
    return ToxicityModel(np.frombuffer(model["weights"], np.float32), model["bias"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with its ``toxicity`` (0 to 1) added; an input column of that name is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts):
        return texts.map(sent.value.score).astype("float64")

    return docs.withColumn("toxicity", toxicity("text"))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents that the classifier may learn from."""
    return (docs.where(~held_out(F.col("doc_id"), HELD_OUT_OF, HELD_OUT)).select("doc_id", "text")
            .join(labels.select("doc_id", "toxic"), "doc_id"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` of three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_toxicity(training_rows(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), HELD_OUT_OF, HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
