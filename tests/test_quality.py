import pytest

from shoplake.operators import quality as Q
from shoplake.plans import quality as P
from tests.compare import assert_same

CASES = [
    (P.null_profile, P.NULL_PROFILE_SQL),
    (P.duplicate_keys, P.DUPLICATE_KEYS_SQL),
    (P.identity_conflicts, P.IDENTITY_CONFLICTS_SQL),
    (P.orphan_references, P.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    assert_same(job(spark, folder), con, sql)


def test_quarantine_rules_in_order(spark):
    # Review rows made up for the test, one per rule plus valid and repeated rows.
    rows = [(None, None, 9, "no id at all"), ("r1", None, 3, "no order"), ("r2", "o2", 0, "zero"),
            ("r3", "o3", None, "no score"), ("r4", "o4", 5, "fine"), ("r4", "o4", 5, "fine"),
            ("r5", "o5", 11, "eleven"), ("r6", "o6", 1, "low")]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, msg string")
    accepted, quarantined = Q.split_reviews(df)
    got = sorted(((r.review_id or ""), r.reason) for r in quarantined.collect())
    assert got == [("", "null_review_id"), ("r1", "null_order_id"), ("r2", "score_out_of_range"),
                   ("r5", "score_out_of_range")]
    assert sorted(r.review_id for r in accepted.collect()) == ["r3", "r4", "r4", "r6"]
    assert accepted.count() + quarantined.count() == df.count()
