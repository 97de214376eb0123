"""Pack documents into fixed windows of tokens, related documents side by side.

Every task packs the documents it reads, block by block, so no text moves
between machines and a lost task is simply run again.  Over each block it builds
one shard of an inverted index.  A seed document opens a window; BM25 finds the
unused documents of the block that share its tokens, and they fill the window
in order of score.  The document that does not fit is cut, and its rest
opens the next window.  So every window of a task is full but the last one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.encoding import encoder, vocabulary_file

WINDOW = 2048
#: The id that ends every document.
END_ID = 1
#: A block is packed once it holds this many tokens or documents.  The latter keeps a document's place in 16 bits.
BLOCK_TOKENS, BLOCK_DOCUMENTS = 4_000_000, 60_000
#: BM25's saturation of repeats and weight of document length.
K1, B = 1.2, 0.75

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class LexicalIndex:
    """One index shard: which unused documents of a block hold each token, and what this adds to their BM25 score."""

    def __init__(self, documents: list[np.ndarray], vocabulary_size: int = 1 << 16):
        lengths = np.array([len(d) for d in documents], np.float64)
        places = np.repeat(np.arange(len(documents), dtype=np.uint32), lengths.astype(np.int64))
        keys = np.sort((np.concatenate(documents).astype(np.uint32) << 16) | places)
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        repeats = np.diff(np.r_[first, len(keys)])
        keys = keys[first]
        self.tokens, self.holders = keys >> 16, (keys & 0xFFFF).astype(np.int64)
        spread = np.bincount(self.tokens, minlength=vocabulary_size)
        weight = np.log1p((len(documents) - spread + 0.5) / (spread + 0.5))
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1))
        self.gains = weight[self.tokens] * repeats * (K1 + 1) / (repeats + norm[self.holders])
        self.vocabulary_size, self.left = vocabulary_size, len(documents)
        self.find_starts()

    def find_starts(self) -> None:
        """Note where the holders of each token start."""
        self.starts = np.searchsorted(self.tokens, np.arange(self.vocabulary_size + 1, dtype=np.uint32))

    def forget_used(self, unused: np.ndarray) -> None:
        """Drop used documents once they are a quarter of those listed; the scores of the others stay the same."""
        left = np.count_nonzero(unused)
        if left < 0.75 * self.left:
            kept = unused[self.holders]
            self.tokens, self.holders, self.gains, self.left = self.tokens[kept], self.holders[kept], self.gains[kept], left
            self.find_starts()

    def related(self, document: np.ndarray, unused: np.ndarray) -> np.ndarray:
        """Places of unused documents that share tokens with a document, best first, ties in block order."""
        self.forget_used(unused)
        tokens = np.unique(document)
        runs = [slice(a, b) for a, b in zip(self.starts[tokens].tolist(), self.starts[tokens + 1].tolist()) if b > a]
        if not runs:
            return np.empty(0, np.int64)
        scores = np.bincount(np.concatenate([self.holders[r] for r in runs]),
                             np.concatenate([self.gains[r] for r in runs]), len(unused))
        scores *= unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


class Packer:
    """Fills windows one after another; ``rows`` gathers the pieces placed so far."""

    def __init__(self, first_sequence: int, window: int):
        self.sequence, self.filled, self.window, self.rows = first_sequence, 0, window, []

    def place(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Put a whole document from the open window on, cut wherever a window ends."""
        start = 0
        while start < len(ids):
            piece = ids[start:start + self.window - self.filled]
            self.rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), self.sequence, self.filled))
            start += len(piece)
            self.filled += len(piece)
            if self.filled == self.window:
                self.sequence, self.filled = self.sequence + 1, 0

    def pack(self, doc_ids: list[int | None], documents: list[np.ndarray]) -> None:
        """Place a block of documents, each seed followed by its unused neighbours until its window is full."""
        index, unused = LexicalIndex(documents), np.ones(len(documents), bool)
        seed = 0
        while True:
            while seed < len(documents) and not unused[seed]:
                seed += 1
            if seed == len(documents):
                return
            last = seed
            while last is not None:  # the document that ran over its window is the next seed
                unused[last] = False
                self.place(doc_ids[last], documents[last])
                seed_document, last, sequence = documents[last], None, self.sequence
                if not self.filled:
                    continue
                for near in index.related(seed_document, unused).tolist():
                    if len(documents[near]) >= self.window - self.filled:
                        last = near
                        break
                    unused[near] = False
                    self.place(doc_ids[near], documents[near])

    def taken(self) -> pa.RecordBatch:
        """The pieces placed since the last call."""
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document in a window of at most ``window`` tokens.

    Each document is its token ids and the end id, so a null or empty text
    still gives one token.  Every id lies in exactly one piece; ``start`` is the
    piece's place in its document and ``offset`` its place in the sequence.
    Repeated rows are packed once each.  Columns other than ``doc_id`` and
    ``text`` are left out.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, packer = encoder(vocabulary), Packer(TaskContext.get().partitionId() << 40, window)
        doc_ids, documents, tokens = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                documents.append(np.append(ids(text.as_py()), np.uint32(END_ID)))
                doc_ids.append(doc_id)
                tokens += len(documents[-1])
                if tokens >= BLOCK_TOKENS or len(documents) == BLOCK_DOCUMENTS:
                    packer.pack(doc_ids, documents)
                    yield packer.taken()
                    doc_ids, documents, tokens = [], [], 0
        if documents:
            packer.pack(doc_ids, documents)
            yield packer.taken()

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)


def packed_sequences(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All ``documents`` packed into windows of 2048 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary or vocabulary_file())
