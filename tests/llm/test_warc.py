import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm import warc
from shoplake.session import run_folder

PAGES = "page_id long, url string, payload binary, digest string, value string"


@pytest.fixture(scope="module")
def payloads():
    """Made-up payloads: binary, empty, null, copies, and some that hold the marks of an archive."""
    rng = random.Random(3)
    sizes = (0, 1, 99, 100, 4096, 16_000, 16_384, 40_000, 300_000)
    found = [rng.randbytes(n) for n in sizes]
    found += [None, b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc" * 2_000, b"\r\n" * 20_000, b"\r\n\r\nWARC/", b"0\r\n\r\n"]
    return [*found, *found[3:], found[2]]


def test_round_trip_of_odd_payloads(spark, payloads):
    rows = [(i, None if i % 3 else f"https://example.org/WARC/1.1/WARC/\r\n{i}", p, "x", None) for i, p in enumerate(payloads)]
    folder = run_folder(spark, "warc")
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    captures = {r.page_id: r for r in warc.read_captures(spark, folder).collect()}
    assert len(captures) == len(rows)
    ids = {r.record_id: r.page_id for r in captures.values()}
    for page_id, _, payload, *_ in rows:
        payload = payload or b""
        found = captures[page_id]
        first = payloads.index(payload) if len(payload) >= 100 else page_id
        assert found.record_type == ("response" if first == page_id else "revisit")
        assert ids[found.refers_to or found.record_id] == first
        assert (None if found.payload is None else bytes(found.payload)) == (payload if first == page_id else None)


def test_repeated_rows_and_missing_ids(spark):
    long, rows = b"word " * 8_000, []
    rows += [(7, "u", long, None, None)] * 3 + [(9, "v", long, None, None), (None, "w", long, None, None)]
    rows += [(None, "w", b"z" * 500, None, None)] * 2
    folder = run_folder(spark, "warc")
    warc.write_archives(spark.createDataFrame(rows, PAGES), folder)
    found = warc.read_captures(spark, folder).groupBy("page_id", "record_type", F.length("payload").alias("n")).count().collect()
    assert {tuple(r) for r in found} == {(7, "response", 40_000, 3), (9, "revisit", None, 1), (None, "revisit", None, 1),
                                         (None, "response", 500, 2)}


def test_archives_of_many_short_pages(spark):
    """Made-up pages, so many that every mark falls on the edge of some read buffer."""
    folder = run_folder(spark, "warc")
    ends = F.element_at(F.array(*[F.lit(end) for end in ("", "\r\n", "\r\n\r\n", "W", "\r\n\r\nWARC")]), F.pmod("id", F.lit(5)).cast("int") + 1)
    pages = spark.range(0, 30_000, 1, 2).select(F.col("id").alias("page_id"), F.lit("u").alias("url"),
                                                F.concat(F.repeat(F.lit("y"), F.pmod("id", F.lit(61)).cast("int")), ends).alias("text"))
    warc.write_archives(pages.withColumn("payload", F.encode("text", "UTF-8")), folder)
    found = warc.read_captures(spark, folder).select("page_id", F.decode("payload", "UTF-8").alias("text"))
    assert found.count() == 30_000 and found.exceptAll(pages.select("page_id", "text")).isEmpty()


def test_no_pages(spark):
    folder = run_folder(spark, "warc")
    warc.write_archives(spark.createDataFrame([], PAGES), folder)
    assert warc.read_captures(spark, folder).collect() == []


def test_a_lost_segment_or_a_cut_file_is_reported(spark, tmp_path):
    segments = list(warc.page_records(1, "u", b"x" * 50_000, "d", None, "2024-01-01T00:00:00Z"))
    for name, records in (("lost", segments[:1] + segments[2:]), ("cut", [segments[0][:-5]])):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.gz").write_bytes(gzip.compress(b"".join(r + warc.END for r in records)))
        with pytest.raises(Exception, match="are missing|than its Content-Length"):
            warc.read_captures(spark, str(tmp_path / name)).collect()


def test_broken_framing_is_reported():
    assert warc.unchunked(b"3;note=1\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.unchunked(b"2\r\nabc\r\n0\r\n\r\n")


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_pages_of_the_samples(spark, request, which):
    pages = spark.read.parquet(f"{request.getfixturevalue(which)}/pages.parquet").select("page_id", "html").collect()
    payloads = [((p.html or "").encode(), p.page_id) for p in pages]
    first = {}
    for payload, page_id in payloads:
        if len(payload) >= 100 and page_id is not None:
            first[payload] = min(first.get(payload, page_id), page_id)
    want = []
    for payload, page_id in payloads:
        named = first.get(payload, page_id)
        revisit = named != page_id
        want.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                     named if revisit else None))
    found = warc.archived_pages(spark, request.getfixturevalue(which)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
