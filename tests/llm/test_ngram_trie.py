import numpy as np
import pytest

from shoplake.llm.ngram_trie import Ascending, Trie, decoded


@pytest.mark.parametrize("n,bound", [(0, 10), (1, 1 << 32), (5, 6), (1000, 1 << 32), (3000, 4000), (700, 1 << 50)])
def test_sequences_round_trip_and_find_successors(n, bound):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, bound, n, dtype=np.uint64))
    packed = Ascending(values, bound)
    assert np.array_equal(packed.get(np.arange(n)), values)
    asked = rng.integers(0, bound, 500, dtype=np.uint64)
    assert np.array_equal(packed.successor(asked), np.searchsorted(values, asked))


def test_trie_answers_like_a_dictionary():
    rng = np.random.default_rng(3)
    contexts = rng.integers(0, 1 << 32, 300, dtype=np.uint64)
    ngrams = np.unique(contexts[rng.zipf(1.3, 20_000) % 300] << np.uint64(32) | rng.integers(0, 5000, 20_000, dtype=np.uint64))
    held, others = ngrams[::2], ngrams[1::2]
    counts = rng.zipf(1.5, len(held)).clip(max=1 << 30)
    with Trie(held, counts) as trie:
        found = decoded(trie.lookup(held))
        assert (np.abs(found / counts - 1) < 0.045).all() and (found[counts < 3] == counts[counts < 3]).all()
        assert (decoded(trie.lookup(others)) == 0).all()
        assert len(trie.lookup(held[:0])) == 0


def test_empty_trie():
    with Trie(np.empty(0, np.uint64), np.empty(0)) as trie:
        assert decoded(trie.lookup(np.array([5], np.uint64)))[0] == 0
