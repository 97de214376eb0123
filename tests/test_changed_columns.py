import tempfile
from dataclasses import replace

import pytest

from shoplake.plans.bronze import ingest_by_name
from shoplake.sources.catalog import scratch_warehouse


def write_extract(text):
    folder = tempfile.mkdtemp(prefix="extract-")
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as part:
        part.write(text)
    return folder


def test_columns_match_by_name_in_any_order_of_loading(spark):
    extracts = {  # made-up sellers
        "moved": 'seller_state,seller_id,seller_city,seller_zip_code_prefix\nSP,a,"",01000\nRJ,b,,\n',
        "dropped": "seller_id,seller_state\nc,MG\n",
        "added": "seller_id,seller_zip_code_prefix,seller_city,seller_state,rating\nd,02000,rio,RJ,4\n"}
    want = {("a", "01000", "", "SP", None), ("b", None, None, "RJ", None), ("c", None, None, "MG", None),
            ("d", "02000", "rio", "RJ", "4")}
    for order in (list(extracts), list(reversed(extracts))):
        warehouse = replace(scratch_warehouse(spark, "names"), merge_schema=True)
        for name in [*order, order[0]]:  # a repeated load replaces itself
            ingest_by_name(spark, "sellers", write_extract(extracts[name]), warehouse, load_id=name)
        for table in (warehouse.read(spark, "bronze", "sellers"), spark.table(warehouse.table_name("bronze", "sellers"))):
            rows = table.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "rating").collect()
            assert len(rows) == 4 and {tuple(r) for r in rows} == want


def test_a_warehouse_of_fixed_columns_refuses(spark):
    with pytest.raises(ValueError):
        ingest_by_name(spark, "sellers", write_extract("seller_id\na\n"), scratch_warehouse(spark, "fixed"))
