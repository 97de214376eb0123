import pytest

from shoplake.operators import graph


def test_components_follow_chains(spark):
    # Made-up sellers: a-b share p1, b-c share p2, c-d share p3 (one chain); e is alone;
    # f only has a null product.
    rows = [("a", "p1"), ("b", "p1"), ("b", "p2"), ("c", "p2"), ("c", "p3"), ("d", "p3"),
            ("e", "p9"), ("f", None), (None, "p1")]
    items = spark.createDataFrame(rows, "seller_id string, product_id string")
    got = {r.seller_id: (r.component, r.component_sellers) for r in graph.seller_overlap_components(items).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1), "f": ("f", 1)}


def exact(con, sql):
    return {r[0]: r[1:] for r in con.execute(sql).fetchall()}


def test_components_on_a_long_chain(spark):
    # Made-up chain of 30 sellers, neighbours sharing one product, ids out of order.
    names = [f"s{(i * 7) % 30:02d}" for i in range(30)]
    rows = [(names[i], f"p{i}") for i in range(29)] + [(names[i + 1], f"p{i}") for i in range(29)]
    rows += [("z1", "q1"), ("z2", "q1")]
    items = spark.createDataFrame(rows, "seller_id string, product_id string")
    got = {r.seller_id: (r.component, r.component_sellers) for r in graph.seller_overlap_components(items).collect()}
    assert all(got[n] == ("s00", 30) for n in names)
    assert got["z1"] == got["z2"] == ("z1", 2)
