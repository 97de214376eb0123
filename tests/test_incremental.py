import pytest
from pyspark.sql import functions as F

from shoplake.plans import incremental, summaries
from shoplake.sources.raw import Sources, load_sources
from tests.compare import normalize, spark_rows


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_updated_wide_table_equals_a_full_rebuild(spark, request, which):
    src = load_sources(spark, request.getfixturevalue(which))
    got = incremental.incremental_orders_consolidated(spark, request.getfixturevalue(which))
    want = summaries.wide_rows(src).drop("ingestion_timestamp")
    assert normalize(spark_rows(got.drop("ingestion_timestamp"))) == normalize(spark_rows(want))

    late = Sources(**{name: getattr(src, name).where(condition) for name, condition in incremental.in_second_load().items()})
    touched = {r.order_id for r in incremental.touched_orders(src, late).collect()}
    stamps = got.groupBy("ingestion_timestamp").agg(F.collect_set("order_id").alias("orders")).orderBy("ingestion_timestamp").collect()
    assert len(stamps) == 2
    assert not touched & set(stamps[0].orders)
    assert set(stamps[1].orders) <= touched
