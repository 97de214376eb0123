"""Token ids of whole texts under a byte-level BPE vocabulary.

The vocabulary is a file of ranks: one base64 token and its id per line.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How the byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The mark that counts as one token of its own, after the last rank.
END_MARK = "<|endoftext|>"


def vocabulary_file(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its ids (none for null), made once per Python worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_MARK: len(ranks)})

    def ids(text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint32)
        if END_MARK in text:
            return np.array(encoding.encode(text, allowed_special="all"), np.uint32)
        return np.frombuffer(array("I", encoding.encode_ordinary(text)), np.uint32)

    return ids
