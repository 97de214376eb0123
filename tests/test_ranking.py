import random

import pytest

from shoplake.operators.ranking import count_beyond


def brute(values, larger_is_worse):
    """For each distinct value, the rows with a strictly worse value; null is the worst of all."""
    def strictly_worse(w, v):
        if w is None:
            return v is not None
        if v is None:
            return False
        return w > v if larger_is_worse else w < v

    return {v: sum(1 for w in values if strictly_worse(w, v)) for v in set(values)}


@pytest.mark.parametrize("larger_is_worse", [True, False])
@pytest.mark.parametrize("partitions", [1, 3, 8])
@pytest.mark.parametrize("seed", [1, 2])
def test_count_beyond_matches_brute_force(spark, larger_is_worse, partitions, seed):
    rng = random.Random(seed)
    # Made-up values with many ties, a hot value and some nulls.
    values = [rng.choice([None, 0, 1, 1, 1, 2, 5, 5, 9]) if rng.random() < 0.5 else rng.randint(0, 40)
              for _ in range(400)] + [7] * 150
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: r.worse for r in count_beyond(df, "v", larger_is_worse, partitions).collect()}
    assert got == brute(values, larger_is_worse)
