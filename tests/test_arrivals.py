import random
import tempfile

import pytest

from shoplake.plans import summaries
from shoplake.sources.catalog import Warehouse
from shoplake.sources.raw import load_sources
from shoplake.sources.schemas import SOURCE_SCHEMAS
from shoplake.streaming import arrivals
from shoplake.streaming.jobs import StreamSetup
from tests.compare import assert_same, duck_views


def land(rows, source, landing, name):
    rows.write.parquet(f"{landing}/shop_{source}-{name}.parquet")


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_files_in_any_order_with_stops_between(spark, request, which, monkeypatch):
    folder = request.getfixturevalue(which)
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="arrivals-")
    setup = StreamSetup(landing, Warehouse(root, prefix=f"arrivals_{which}_"), f"{root}/checkpoint", files_per_batch=2)
    src = load_sources(spark, folder)
    parts = [(source, i, part) for source in SOURCE_SCHEMAS
             for i, part in enumerate(getattr(src, source).randomSplit([1.0, 1.0], seed=7))]
    random.Random(3).shuffle(parts)
    # Items and payments land before any order; the last part of every source lands after the first tables exist.
    first = [p for p in parts if p[0] in ("order_items", "payments") and p[1] == 0]
    later = [p for p in parts if p not in first]
    for rounds, landed in enumerate((first, later[:6], later[6:])):
        for source, i, part in landed:
            land(part, source, landing, i)
        if rounds == 1:  # stopped after bronze has the files and before gold is complete
            with monkeypatch.context() as stopped, pytest.raises(RuntimeError, match="stopped"):
                def stop(*_):
                    raise RuntimeError("stopped")

                stopped.setattr(arrivals, "write_gold", stop)
                arrivals.run_arrivals(spark, setup)
        arrivals.run_arrivals(spark, setup)
    assert not arrivals.apply_new_loads(spark, setup.warehouse)

    con = duck_views(folder, [f"shop_{s}" for s in SOURCE_SCHEMAS])
    for table, sql in (("customer_summary", summaries.CUSTOMER_SUMMARY_SQL), ("product_summary", summaries.PRODUCT_SUMMARY_SQL),
                       ("seller_summary", summaries.SELLER_SUMMARY_SQL)):
        assert_same(setup.warehouse.read(spark, "gold", table), con, sql)
    for source in SOURCE_SCHEMAS:
        assert setup.warehouse.read(spark, "bronze", source).count() == getattr(src, source).count()


def test_one_call_takes_in_all_that_has_landed(spark, sf0001):
    con = duck_views(sf0001, [f"shop_{s}" for s in SOURCE_SCHEMAS])
    assert_same(arrivals.refresh_on_file_arrival(spark, sf0001), con, summaries.CUSTOMER_SUMMARY_SQL)
