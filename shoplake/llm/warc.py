"""Web archives (WARC) of page captures: written by Spark, read back and put together again.

A page whose payload another page already has is written as a ``revisit``, which
names that page's record instead of repeating the payload.  Messages are sent in
chunked transfer framing.  A message longer than ``SEGMENT_BYTES`` is cut into
segments: the first lies in the page's own record, the others in ``continuation``
records, which may lie in any archive.  Reading groups them by the record they
continue, orders them by number, checks the total length and undoes the framing.

Archives are gzip files.  Each is read by one task as a stream, so memory holds
single records, never a file.  A null payload counts as an empty one.  Exact
copies of a page row are kept, each as a record; rows without a page id never
serve as the record that others name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import materialize, run_folder

#: Longest part of a message that one record holds.  Larger archives of larger files can take megabytes.
SEGMENT_BYTES = 16 << 10
#: Longest chunk of the transfer framing.
CHUNK_BYTES = 4 << 10
#: Equal payloads of at least so many bytes are stored once.
LEAST_SHARED_BYTES = 100

#: Each record begins with ``START``; ``END`` parts its fields from its block and ends the block.  Spark's reader can
#: only be trusted with a mark that holds no beginning of itself again, so archives are cut at ``START`` alone.
START, END = b"WARC/", b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"

RECORDS = ("record_id string, record_type string, url string, page_id long, refers_to string, origin string, "
           "number int, total long, block binary")


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; raises ValueError if the framing is broken."""
    found, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size, at = int(body[at:line_end].partition(b";")[0], 16), line_end + 2
        if not size:
            return b"".join(found)
        found.append(body[at:at + size])
        at += size + 2
        if body[at - 2:at] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")


def http_payload(message: bytes) -> bytes:
    """The payload of an HTTP message, its transfer framing undone."""
    head, _, body = message.partition(END)
    lines = [line.partition(b":") for line in head.lower().split(b"\r\n")]
    framed = any(name == b"transfer-encoding" and value.strip() == b"chunked" for name, _, value in lines)
    return unchunked(body) if framed else body


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without the mark that ends it; fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in {**fields, "Content-Length": len(block)}.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None,
                 written_at: str) -> Iterator[bytes]:
    """The records of one page: a revisit if ``first``, another page, has its payload; else a response and its continuations."""
    name = "<urn:page:{}:{}>".format
    own = name("" if page_id is None else page_id, digest)
    common = {"WARC-Date": written_at, "Content-Type": "application/http;msgtype=response"}
    fields = {"WARC-Record-ID": own, **common, "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page_id,
              "WARC-Target-URI": None if url is None else " ".join(url.split())}
    if first is not None and first != page_id:
        yield record({"WARC-Type": "revisit", **fields, "WARC-Refers-To": name(first, digest),
                      "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, HTTP_HEAD + END)
        return
    message = HTTP_HEAD + END + chunked(payload)
    parts = [message[i:i + SEGMENT_BYTES] for i in range(0, len(message), SEGMENT_BYTES)]
    yield record({"WARC-Type": "response", **fields, "WARC-Segment-Number": 1 if parts[1:] else None}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        last = {"WARC-Segment-Total-Length": len(message)} if number == len(parts) else {}
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{number}>", **common,
                      "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": number, **last}, part)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``payload`` (binary) of every row to gzip archives in a new ``folder``."""
    written_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = (pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
                .withColumn("digest", F.sha2("payload", 256)))
    # Stored, so that Spark can split a payload that many pages share in the join.
    shared = materialize(captures.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
                         .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                rows = batch.slice(start, 100).to_pylist()
                records = [r for row in rows for r in page_records(**row, written_at=written_at)]
                yield pa.record_batch([pa.array(records, pa.binary())], ["value"])

    (captures.join(shared.drop("pages"), "digest", "left").select("page_id", "url", "payload", "digest", "first")
     .mapInArrow(written, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").text(folder))


def records_of(fragments: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of each record, from files cut wherever ``START`` stands.

    A block may itself hold that mark: its length tells, and its fragments are
    joined again.  A record that is shorter or longer than it says raises ValueError.
    """
    file, head, fields, parts, missing = "", b"", {}, [], 0
    for path, fragment in fragments:
        if path != file and (missing or head):
            break
        file = path
        if missing:
            parts += [START, fragment]
            missing -= len(START) + len(fragment)
        elif END not in fragment:  # nothing, before the first record, or a field that holds the mark
            head += fragment and fragment + START
            continue
        else:
            head, _, block = (head + fragment).partition(END)
            lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
            fields = {name.strip().lower(): value.strip() for name, _, value in lines}
            head, parts, missing = b"", [block], int(fields["content-length"]) + len(END) - len(block)
        if missing < 0:
            break
        if not missing:
            yield fields, b"".join(parts)[:-len(END)]
    if missing or head:
        raise ValueError(f"a record in {file} is {'longer' if missing < 0 else 'shorter'} than its Content-Length")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the gzip archives in ``folder``, continuations included (see ``RECORDS``)."""
    names = ("warc-record-id", "warc-type", "warc-target-uri", "page-id", "warc-refers-to", "warc-segment-origin-id",
             "warc-segment-number", "warc-segment-total-length")
    columns = [part.split() for part in RECORDS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in columns])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                for path, value in zip(*batch.columns):
                    yield path.as_py(), value.as_py()

        held, size = [], 0
        for fields, block in records_of(rows()):
            values = [fields.get(name) for name in names]
            held.append([int(v) if v and kind in ("int", "long") else v for v, (_, kind) in zip(values, columns)] + [block])
            size += len(block)
            if size > 1 << 20:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    text = spark.read.option("lineSep", START.decode()).text(folder)
    return text.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(parsed, RECORDS)


def joined_segments(segments: pa.Table) -> pa.Table:
    """The whole record of the segments that share an origin, once for each copy that was written.

    Raises ValueError if a segment is missing or the total length is wrong.
    """
    rows = sorted(segments.to_pylist(), key=lambda r: r["number"])
    copies = sum(r["number"] == 1 for r in rows)
    each = rows[::max(copies, 1)]
    message = b"".join(r["block"] for r in each)
    if [r["number"] for r in rows] != [n + 1 for n in range(len(each)) for _ in range(copies)] or len(message) != each[-1]["total"]:
        raise ValueError(f"segments of {rows[0]['key']} are missing or their total length is wrong")
    whole = {**each[0], "block": message}
    return pa.Table.from_pylist([whole] * copies, schema=segments.schema).drop_columns(["key"])


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and revisits in ``folder`` with their ``payload``, put together from their segments.

    A revisit has no payload; ``refers_to`` is the ``record_id`` that has it.
    """
    records = read_records(spark, folder)
    whole = records.where("number is null")
    segments = records.where("number is not null").withColumn("key", F.coalesce("origin", "record_id"))
    joined = segments.groupBy("key").applyInArrow(joined_segments, RECORDS)

    @F.pandas_udf("binary")
    def payload(blocks):
        return blocks.map(http_payload, na_action="ignore")

    message = F.when(F.col("record_type") == "response", F.col("block"))
    return (whole.unionByName(joined).select("record_id", "record_type", "url", "page_id", "refers_to", message.alias("message"))
            .withColumn("payload", payload("message")).drop("message"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all ``pages`` to archives, read these back and report the payload of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    folder = run_folder(spark, "archives")
    write_archives(pages.select("page_id", "url", F.encode("html", "UTF-8").alias("payload")), folder)
    found = materialize(read_captures(spark, folder).select(
        "record_id", "record_type", "page_id", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")))
    responses = found.where("record_type = 'response'")
    named = responses.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"), "payload_bytes",
                             "payload_digest").dropDuplicates(["refers_to"])
    revisits = found.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(named, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return (responses.select(*columns, F.lit(None).cast("long").alias("refers_to"))
            .unionByName(revisits.select(*columns, F.col("first").alias("refers_to"))))
