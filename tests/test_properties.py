"""Property checks of deduplication on generated rows (made up by hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplake.operators import cleaning

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", " a", "A"]))
values = st.one_of(st.none(), st.sampled_from(["delivered", "shipped", "Delivered", "canceled", ""]))
rows = st.lists(st.tuples(keys, keys, values), min_size=0, max_size=25)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_dedupe_keeps_one_input_row_per_key(spark, data):
    df = spark.createDataFrame(data, "order_id string, customer_id string, order_status string")
    out = [tuple(r) for r in cleaning.dedupe(df, ["order_id"]).collect()]
    assert sorted({r[0] for r in out}, key=repr) == sorted({r[0] for r in data}, key=repr)
    assert len(out) == len({r[0] for r in data})
    assert all(r in data for r in out)
    again = [tuple(r) for r in cleaning.dedupe(df.repartition(3), ["order_id"]).collect()]
    assert sorted(out, key=repr) == sorted(again, key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_clean_orders_are_valid_deduplicated_sales(spark, data):
    df = spark.createDataFrame(data, "order_id string, customer_id string, order_status string")
    out = [tuple(r) for r in cleaning.clean_orders(df).collect()]
    assert len({r[0] for r in out}) == len(out)
    for order_id, customer_id, status in out:
        assert order_id is not None and customer_id is not None
        assert status in ("delivered", "shipped")
        assert (order_id, customer_id, status) in data
