"""Typed CSV reading of raw extracts; every file here is made up for the test."""

import datetime as dt
from decimal import Decimal as D

from shoplake.sources.raw import read_extract


def write(tmp_path, name, text):
    path = tmp_path / name
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_sellers_bind_by_position_and_keep_leading_zeros(spark, tmp_path):
    # Header names differ from the schema on purpose: fields bind by position.
    path = write(tmp_path, "shop_sellers.csv", "a,b,c,d\ns1,01001,campinas,SP\ns2,,\"\", RJ \n")
    rows = sorted(tuple(r) for r in read_extract(spark, path, "sellers").collect())
    assert rows == [("s1", "01001", "campinas", "SP"), ("s2", None, "", " RJ ")]


def test_bad_cells_become_null_and_rows_stay(spark, tmp_path):
    text = ("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
            "o1,1,p1,s1,2021-03-04 10:11:12,1.005,abc\n"
            "o2,x,p2,s2,not a date,123456789.00,2.50\n")
    rows = {r.order_id: r for r in read_extract(spark, write(tmp_path, "items.csv", text), "order_items").collect()}
    assert len(rows) == 2
    assert rows["o1"].price == D("1.01") and rows["o1"].freight_value is None
    assert rows["o1"].shipping_limit_date.replace(tzinfo=None) in (
        dt.datetime(2021, 3, 4, 10, 11, 12), dt.datetime.fromtimestamp(1614852672))
    assert rows["o2"].order_item_id is None and rows["o2"].shipping_limit_date is None
    assert rows["o2"].price is None and rows["o2"].freight_value == D("2.50")


def test_review_text_spans_lines_and_keeps_quotes(spark, tmp_path):
    text = ('review_id,order_id,review_score,review_comment_title,review_comment_message,'
            'review_creation_date,review_answer_timestamp\n'
            'r1,o1,5,,"chegou ""rapido""\r\nmuito bom\\",2021-01-18 00:00:00,2021-01-19 10:00:00\n'
            'r2,o2,eleven,t,"  spaced  ",2021-01-20,n/a\n')
    rows = {r.review_id: r for r in read_extract(spark, write(tmp_path, "reviews.csv", text), "reviews").collect()}
    assert len(rows) == 2
    assert rows["r1"].review_comment_message == 'chegou "rapido"\r\nmuito bom\\'
    assert rows["r1"].review_comment_title is None
    assert rows["r1"].review_creation_date == dt.date(2021, 1, 18)
    assert rows["r2"].review_score is None and rows["r2"].review_comment_message == "  spaced  "
    assert rows["r2"].review_answer_timestamp == "n/a"
