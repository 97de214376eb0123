import random
import tempfile
from datetime import date, timedelta

from pyspark.sql import functions as F

from shoplake.plans.histories import table_as_of, take_in
from shoplake.sources.catalog import Warehouse
from shoplake.sources.schemas import SELLERS


def test_any_past_day_can_be_rebuilt(spark):
    """Made-up sellers that come, change, go and come back over six loads, one of them taken in twice."""
    rng, days = random.Random(8), [date(2023, 1, 1) + timedelta(days=10 * i) for i in range(6)]
    wh, loads = Warehouse(tempfile.mkdtemp(prefix="history-"), prefix="history_"), {}
    for day in days:
        rows = [(f"s{i}", rng.choice((None, "1", "2")), "town", None) for i in range(30) if rng.random() < 0.7]
        loads[day] = rows
        extra = [(None, "1", "x", "y"), ("s99", None, "b", None), ("s99", "0", "a", None)]
        for _ in range(2 if day == days[2] else 1):
            take_in(spark, wh, "sellers", spark.createDataFrame(rows + extra, SELLERS), day)
    for day, rows in loads.items():
        want = {*rows, ("s99", "0", "a", None)}
        for later in (day, day + timedelta(days=9)):
            found = table_as_of(spark, wh, "sellers", later).collect()
            assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert table_as_of(spark, wh, "sellers", date(2022, 12, 31)).isEmpty()
    history = wh.read(spark, "silver", "sellers_history")
    assert history.where("seller_id = 's99'").count() == 1
    changes = sum(dict((r[0], r) for r in loads[a]).get(f"s{i}") != dict((r[0], r) for r in loads[b]).get(f"s{i}")
                  and any(r[0] == f"s{i}" for r in loads[b]) for a, b in zip(days, days[1:]) for i in range(30))
    assert history.count() == 1 + len(loads[days[0]]) + changes


def test_a_corrected_load_of_the_same_day_replaces_the_first(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="history-"), prefix="history_same_day_")
    for day, zip_code in ((1, "1"), (2, "2"), (2, "3")):
        take_in(spark, wh, "sellers", spark.createDataFrame([("s", zip_code, None, None)], SELLERS), date(2023, 1, day))
    rows = wh.read(spark, "silver", "sellers_history").select("seller_zip_code_prefix", F.dayofmonth("valid_from")).collect()
    assert {tuple(r) for r in rows} == {("1", 1), ("3", 2)}
