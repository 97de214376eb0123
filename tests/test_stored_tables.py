import os
import subprocess
import sys
import tempfile
import uuid

from shoplake.plans import refresh, summaries
from shoplake.sources import catalog
from shoplake.sources.catalog import Warehouse, scratch_warehouse
from tests.compare import normalize, spark_rows

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def leave_partial_write(warehouse, layer, table):
    """What a killed first write leaves: files without a commit."""
    folder = f"{warehouse.layer_folder(layer)}/{table}/data-killed/_temporary/0"
    os.makedirs(folder)
    with open(f"{folder}/part-00000.parquet", "wb") as part:
        part.write(b"cut short")


def test_partial_first_writes_do_not_stop_a_restart(spark, sf0001):
    warehouse = scratch_warehouse(spark, "killed")
    for layer, table in (("bronze", "orders"), ("silver", "orders_consolidated"), ("gold", "product_summary")):
        leave_partial_write(warehouse, layer, table)
    got = refresh.refresh_all_layers(spark, sf0001, warehouse, run_id="r")
    assert normalize(spark_rows(got)) == normalize(spark_rows(summaries.product_summary_of(spark, sf0001)))


def test_second_refresh_gives_the_same_tables(spark, sf0001):
    warehouse = scratch_warehouse(spark, "twice")
    first = normalize(spark_rows(refresh.refresh_all_layers(spark, sf0001, warehouse)))
    assert normalize(spark_rows(refresh.refresh_all_layers(spark, sf0001, warehouse))) == first
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet").count()
    assert warehouse.read(spark, "bronze", "orders").count() == 2 * orders


def test_a_table_can_be_replaced_from_its_own_rows(spark):
    warehouse = scratch_warehouse(spark, "self")
    warehouse.write(spark.range(5), "silver", "numbers")
    warehouse.write(warehouse.read(spark, "silver", "numbers").where("id > 2"), "silver", "numbers")
    assert warehouse.read(spark, "silver", "numbers").count() == 2
    assert spark.table(warehouse.table_name("silver", "numbers")).count() == 2


def test_other_processes_find_the_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="processes-")
    common = ["--warehouse", f"{root}/lake", "--prefix", f"p{uuid.uuid4().hex[:8]}_"]
    landing = ["--source", sf0001, "--format", "parquet"]
    for args in (["refresh", *landing, "--run-id", "a"], ["refresh", *landing, "--run-id", "a"], ["layer", "gold"],
                 ["stream", "ingest_orders", "--landing", sf0001, "--format", "parquet", "--checkpoint", f"{root}/c"]):
        done = subprocess.run([sys.executable, "-m", "shoplake", *args, *common], cwd=root, capture_output=True, text=True,
                              env=os.environ | {"PYTHONPATH": ROOT, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"})
        assert done.returncode == 0, done.stderr[-2000:]
    warehouse = Warehouse(f"{root}/lake", prefix=common[-1])
    got = warehouse.read(spark, "gold", "product_summary")
    assert normalize(spark_rows(got)) == normalize(spark_rows(summaries.product_summary_of(spark, sf0001)))
    assert warehouse.read(spark, "bronze", "orders").count() == 2 * spark.read.parquet(f"{sf0001}/shop_orders.parquet").count()


def test_many_loads_leave_few_records_and_folders(spark, monkeypatch):
    monkeypatch.setattr(catalog, "SET_COMMITS", 3)
    warehouse, want = scratch_warehouse(spark, "many"), {}
    for k in range(18):
        load = f"batch-{k:03d}"
        want[load] = [k, k + 1]
        warehouse.write_load(spark.createDataFrame([(k,), (k + 1,)], "n long").coalesce(1), "bronze", "numbers", load)
        if k == 15:  # repeat a load that was put together with others long ago
            want["batch-002"] = [-1]
            warehouse.write_load(spark.createDataFrame([(-1,)], "n long").coalesce(1), "bronze", "numbers", "batch-002")
    number, records = warehouse._records(spark, "bronze", "numbers")
    assert number > 4 and len(records) < 12 and len(warehouse.parts(spark, "bronze", "numbers")) < 10
    rows = sorted((load, n) for load, numbers in want.items() for n in numbers)
    for table in (warehouse.read(spark, "bronze", "numbers"), spark.table(warehouse.table_name("bronze", "numbers"))):
        assert sorted((r["load_id"], r["n"]) for r in table.collect()) == rows
    assert sorted(warehouse.load_ids(spark, "bronze", "numbers")) == sorted(want)
    assert sorted(r["n"] for r in warehouse.read_load(spark, "bronze", "numbers", "batch-001", "batch-017").collect()) == [1, 2, 17, 18]
    assert warehouse.has_load(spark, "bronze", "numbers", "batch-005")
    assert not warehouse.has_load(spark, "bronze", "numbers", "batch-0055")


def test_large_loads_keep_their_folders(spark, monkeypatch):
    monkeypatch.setattr(catalog, "SET_COMMITS", 3)
    monkeypatch.setattr(catalog, "LARGE_LOAD", 5_000)
    warehouse = scratch_warehouse(spark, "large")
    for k, rows in enumerate((10, 100_000, 10, 10, 10, 10, 10)):
        warehouse.write_load(spark.range(rows).coalesce(1), "bronze", "numbers", f"load-{k}")
    parts = {p.load_id: p for p in warehouse.parts(spark, "bronze", "numbers")}
    assert parts["load-1"].upto is None and parts["load-1"].merges is None and parts["load-0"].upto
    assert warehouse.read(spark, "bronze", "numbers").count() == 100_060


def test_a_set_of_records_cut_short_is_passed_over(spark):
    warehouse = scratch_warehouse(spark, "cut")
    warehouse.write(spark.range(5), "silver", "numbers")
    os.makedirs(f"{warehouse.layer_folder('silver')}/numbers/commits/1/_temporary/0")
    assert warehouse.read(spark, "silver", "numbers").count() == 5
    warehouse.write(spark.range(7), "silver", "numbers")
    assert warehouse.read(spark, "silver", "numbers").count() == 7


def test_a_commit_starts_no_python_worker(spark, monkeypatch):
    warehouse = scratch_warehouse(spark, "workers")
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    warehouse.write(spark.range(3), "silver", "numbers")
    assert warehouse.read(spark, "silver", "numbers").count() == 3
