"""Nearest neighbours by cosine: exact answers from a block matrix join that mostly works on bytes.

Queries and candidates are packed into blocks, and each block of queries meets
each block of candidates in one task.  Vectors of length one are rounded to
int8; the product of two rounded blocks gives all their cosines with an error
that the rounding bounds.  Only pairs that may still be among the ``k`` nearest
are recomputed from the original vectors.  Each task returns ``k`` rows a query,
which heaps merge.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import materialize

#: Vectors in a block, about: a pair of blocks with 1,000 dimensions takes 40 MB.
QUERY_BLOCK, CANDIDATE_BLOCK = 1_024, 4_096


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of vectors that have a direction.

    Null, empty and zero vectors and those with a null, infinite or NaN
    component take no part, nor do rows without an id.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))


def in_blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Vectors of equal length packed into blocks of about ``size``, and the number of blocks."""
    count = max(1, -(-vectors.count() // size))
    packed = (vectors.groupBy(F.size("embedding").alias("dimensions"), F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(name))
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias(f"{name}_rows")))
    return packed, count


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as whole numbers up to 127, the scale of each row, and the length of what rounding took away."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    return whole.astype(np.int8), scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    scale = np.abs(a).max(axis=1, keepdims=True), np.abs(b).max(axis=1, keepdims=True)  # no overflow in the squares
    a, b = a / scale[0], b / scale[1]
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> Iterator[tuple[int, int, float]]:
    """(query, candidate, cosine) of the ``k`` nearest candidates of each query in a pair of blocks."""
    def unit(rows: np.ndarray) -> np.ndarray:
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    whole_q, scale_q, lost_q = rounded(unit(queries))
    whole_v, scale_v, lost_v = rounded(unit(vectors))
    # Products of bytes are whole numbers below 2^24 up to 1,040 dimensions, so float32 holds them exactly.
    kind = np.float32 if queries.shape[1] <= 1_040 else np.float64
    about = (whole_q.astype(kind) @ whole_v.astype(kind).T) * scale_q[:, None] * scale_v
    error = lost_q[:, None] + lost_v * (1 + lost_q[:, None]) + 1e-9
    about[query_ids[:, None] == ids] = -np.inf  # a vector is no neighbour of itself
    least = np.sort(about - error, axis=1)[:, -min(k, len(ids))]
    for row, query in enumerate(query_ids):
        near = np.flatnonzero((about[row] + error[row] >= least[row]) & np.isfinite(about[row]))
        exact = cosines(np.broadcast_to(queries[row], (len(near), queries.shape[1])), vectors[near])
        for score, negative in heapq.nlargest(k, zip(exact.tolist(), (-ids[near]).tolist())):
            yield int(query), -negative, score


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    The score is the cosine of the original vectors.  Ties go to the smaller
    ``vec_id``.  A query's own row is left out; a query with fewer candidates
    gets them all.  Only vectors of the same number of dimensions are compared.
    Repeated rows of a vector count once.
    """
    query_blocks, n_queries = in_blocks(materialize(usable(queries)), QUERY_BLOCK, "q")
    blocks, n_blocks = in_blocks(materialize(usable(vectors)), CANDIDATE_BLOCK, "c")
    # Every block goes to the tasks (q, c) that need it.
    left = query_blocks.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).withColumn("c", F.col("c").cast("long"))
    right = blocks.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1)))).withColumn("q", F.col("q").cast("long"))
    key = ["dimensions", "q", "c"]
    tasks = min(n_queries * n_blocks, 10_000)
    pairs = left.repartition(tasks, *key).join(right.repartition(tasks, *key).hint("shuffle_hash"), key)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
            ids, embeddings = rows.values.field("vec_id"), rows.values.field("embedding")
            found, first = np.unique(ids.to_numpy(), return_index=True)
            return found, embeddings.flatten().to_numpy().reshape(len(ids), -1)[first]

        for batch in batches:
            for own, others in zip(batch.column(0), batch.column(1)):
                found = list(nearest_in_block(*read(own), *read(others), k))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    list(zip(*found)) or [(), (), ()], (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = pairs.select("q_rows", "c_rows").mapInArrow(searched, "query_id long, vec_id long, score double")

    def merged(lists: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {}
        for batch in lists:
            for query, vec, score in zip(*(c.to_pylist() for c in batch.columns)):
                heap = best.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec))
        rows = [(q, rank, -v, s) for q, heap in best.items() for rank, (s, v) in enumerate(sorted(heap, reverse=True), 1)]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, (
            pa.int64(), pa.int32(), pa.int64(), pa.float64()))], ["query_id", "rank", "vec_id", "score"])

    return found.repartition("query_id").mapInArrow(merged, "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest of all ``embeddings`` for every fiftieth of them."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)
