"""Tables of one environment, stored by path and registered in the session's catalog.

Tables are named ``[catalog.]<prefix><layer>_<env>.<table>``, for example
``bronze_prd.orders``, and live under the warehouse root, which should be
shared storage.  Reads and writes of one environment never touch another's.

Every write goes to a fresh folder.  Once it is complete, one small commit
record names the folder, and only then do readers see it.  So a write cut short
leaves nothing that anyone reads or that a later write trips over, a table can
be replaced while it is read, and any process finds the tables from their
records.  Writes to one table are expected to follow one another.

A load has an id: committing the same id again replaces the first attempt, so
a repeated load never doubles rows.

Commit records are kept in numbered sets.  A set that is full is followed by one
that starts with all the table holds, so nobody has to read older ones.  On that
occasion small loads are put together in one folder.  So a table that takes in a
load every minute for years still has few records to read and few folders.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder

LOAD_ID = "load_id"
COMMITS = "sequence long, load_id string, upto string, folder string, merges int, replaces boolean"
#: Commits in a set of records, and folders of small loads that are put together.
SET_COMMITS = 100
#: Loads of this many bytes or more keep a folder of their own.
LARGE_LOAD = 256 << 20


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


@dataclass(frozen=True)
class Part:
    """A folder of a table: one load, or many small ones from ``load_id`` up to ``upto`` in the order of their ids."""

    load_id: str
    folder: str
    upto: str | None = None
    #: How often the rows were put together with others; none for folders that stay as they are.
    merges: int | None = None

    def may_hold(self, load_id: str) -> bool:
        return self.load_id <= load_id <= (self.upto or self.load_id)


@dataclass(frozen=True)
class Warehouse:
    """Where the layers of one environment live."""

    root: str
    env: str = "dev"
    prefix: str = ""
    catalog: str | None = None
    fmt: str = "parquet"
    #: Whether loads of a table may differ in columns; readers then find the columns of all loads.
    merge_schema: bool = False

    def database(self, layer: str) -> str:
        db = f"{self.prefix}{layer}_{self.env}"
        return f"{self.catalog}.{db}" if self.catalog else db

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def layer_folder(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{self.database(layer).split('.')[-1]}.db"

    def ensure_layer(self, spark: SparkSession, layer: str) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database(layer))} LOCATION '{self.layer_folder(layer)}'")

    def _records(self, spark: SparkSession, layer: str, table: str) -> tuple[int, list[Row]]:
        """Number and rows of the newest set of commit records."""
        def stored(number: int) -> DataFrame | None:
            try:
                return spark.read.schema(COMMITS).json(f"{self.layer_folder(layer)}/{table}/commits/{number}")
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
                return None

        newest, beyond = 0, 1
        while stored(beyond) is not None:
            newest, beyond = beyond, 2 * beyond
        while beyond - newest > 1:
            middle = (newest + beyond) // 2
            newest, beyond = (newest, middle) if stored(middle) is None else (middle, beyond)
        for number in range(newest, -1, -1):  # a write cut short can leave a set without records
            found = stored(number)
            if found is not None and (rows := found.collect()):
                return number, rows
        return 0, []

    @staticmethod
    def _live(records: list[Row]) -> list[Part]:
        start = max((r.sequence for r in records if r.replaces), default=0)
        live: dict[str, Part] = {}
        for r in sorted(records, key=lambda r: r.sequence):
            if r.sequence >= start:
                live[r.folder if r.upto else r.load_id] = Part(r.load_id, r.folder, r.upto, r.merges)
        return list(live.values())

    def parts(self, spark: SparkSession, layer: str, table: str) -> list[Part]:
        """The folders that make up the table now; none if it does not exist."""
        return self._live(self._records(spark, layer, table)[1])

    def _load(self, spark: SparkSession, layer: str, table: str, parts: list[Part]) -> DataFrame:
        return (spark.read.format(self.fmt).option("mergeSchema", self.merge_schema)
                .load([f"{self.layer_folder(layer)}/{table}/{p.folder}" for p in parts]))

    def load_ids(self, spark: SparkSession, layer: str, table: str) -> list[str]:
        """Ids of the loads that make up the table; small loads without rows may be missing."""
        parts = self.parts(spark, layer, table)
        merged = [p for p in parts if p.upto]
        inside = self._load(spark, layer, table, merged).select(LOAD_ID).distinct().collect() if merged else []
        return [r[0] for r in inside] + [p.load_id for p in parts if not p.upto]

    def has_load(self, spark: SparkSession, layer: str, table: str, load_id: str) -> bool:
        """Whether the table holds a load; false for a small one without rows that was put together with others."""
        near = [p for p in self.parts(spark, layer, table) if p.may_hold(load_id)]
        return (any(not p.upto for p in near)
                or bool(near) and not self._load(spark, layer, table, near).where(F.col(LOAD_ID) == load_id).isEmpty())

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        return bool(self.parts(spark, layer, table))

    def load_type(self, spark: SparkSession, layer: str, table: str) -> str:
        """'incremental' if the target table exists, otherwise 'full'."""
        return "incremental" if self.exists(spark, layer, table) else "full"

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """The table as its last commit left it, also if another process wrote it."""
        parts = self.parts(spark, layer, table)
        if not parts:
            raise LookupError(f"no table {self.table_name(layer, table)} under {self.root}")
        bucketed = self._bucketed_name(layer, table, parts[0].folder)
        if len(parts) == 1 and spark.catalog.tableExists(bucketed):
            return spark.table(bucketed)
        return self._load(spark, layer, table, parts)

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite",
              partition_by: list[str] | None = None,
              bucket_by: tuple[int, list[str]] | None = None, load_id: str | None = None) -> str:
        """Write ``df`` as a table of ``layer``; ``overwrite`` replaces, ``append`` adds.

        ``df`` may read the table that it replaces.  ``bucket_by=(n, columns)``
        hash-buckets the table (sorted within each bucket); in the session that
        wrote them, two tables bucketed the same way on a join key join without
        a shuffle.
        """
        spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex}"
        self.ensure_layer(spark, layer)
        base = f"{self.layer_folder(layer)}/{table}"
        writer = df.write.format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            buckets, cols = bucket_by
            (writer.bucketBy(buckets, *cols).sortBy(*cols).option("path", f"{base}/{folder}")
             .saveAsTable(self._bucketed_name(layer, table, folder)))
        else:
            writer.save(f"{base}/{folder}")
        loads = mode == "append" and LOAD_ID in df.columns and not (partition_by or bucket_by)
        self._commit(spark, layer, table, Part(load_id or folder, folder, merges=0 if loads else None), mode == "overwrite")
        return self.table_name(layer, table)

    def _commit(self, spark: SparkSession, layer: str, table: str, new: Part, replaces: bool) -> None:
        """Make a written folder part of the table, in place of an earlier load of the same id."""
        number, records = self._records(spark, layer, table)
        others = [] if replaces else [p for p in self._live(records) if p.upto or p.load_id != new.load_id]
        kept, added = [self._without(spark, layer, table, p, new.load_id) for p in others], [new]
        if kept != others or len({r.sequence for r in records}) >= SET_COMMITS:
            kept = self._put_together(spark, layer, table, kept)
            number, added, replaces = number + 1, [*kept, new], True
        sequence = max([time.time_ns(), *[r.sequence + 1 for r in records]])
        rows = [{"sequence": sequence, "load_id": p.load_id, "upto": p.upto, "folder": p.folder, "merges": p.merges,
                 "replaces": replaces} for p in added]
        # One literal, since rows of a Python list would pass through Python workers that have to start first.
        records = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{COMMITS}>>")
        (spark.range(0, 1, 1, 1).select(F.inline(records)).write.mode("append")
         .json(f"{self.layer_folder(layer)}/{table}/commits/{number}"))
        self._show(spark, layer, table, [*kept, new])

    def _without(self, spark: SparkSession, layer: str, table: str, part: Part, load_id: str) -> Part:
        """The part itself, or a copy without the load if it is one of several in there."""
        if not part.upto or not part.may_hold(load_id):
            return part
        rows = self._load(spark, layer, table, [part])
        if rows.where(F.col(LOAD_ID) == load_id).isEmpty():
            return part
        return self._rewritten(rows.where(F.col(LOAD_ID) != load_id), layer, table, part)

    def _put_together(self, spark: SparkSession, layer: str, table: str, parts: list[Part]) -> list[Part]:
        """The parts, small ones that were merged equally often put together where there are many of them."""
        for merges in sorted({p.merges for p in parts if p.merges is not None}):
            alike = [p for p in parts if p.merges == merges]
            if len(alike) < SET_COMMITS:
                continue
            files = spark.read.format("binaryFile").load([f"{self.layer_folder(layer)}/{table}/{p.folder}" for p in alike])
            sizes = dict(files.groupBy(F.element_at(F.split("path", "/"), -2)).agg(F.sum("length")).collect())
            small = [p for p in alike if sizes.get(p.folder, 0) < LARGE_LOAD]
            settled = [replace(p, merges=None) for p in alike if p not in small]
            parts = [p for p in parts if p not in alike] + settled
            if small:
                files_wanted = 1 + sum(sizes.get(p.folder, 0) for p in small) // LARGE_LOAD
                rows = self._load(spark, layer, table, small).repartitionByRange(files_wanted, LOAD_ID)
                whole = Part(min(p.load_id for p in small), "", max(p.upto or p.load_id for p in small), merges + 1)
                parts.append(self._rewritten(rows, layer, table, whole))
        return parts

    def _rewritten(self, rows: DataFrame, layer: str, table: str, part: Part) -> Part:
        folder = f"data-{uuid.uuid4().hex}"
        rows.sortWithinPartitions(LOAD_ID).write.format(self.fmt).save(f"{self.layer_folder(layer)}/{table}/{folder}")
        return replace(part, folder=folder)

    def register(self, spark: SparkSession, layer: str, table: str) -> None:
        """Make the table's current rows readable by name in this session's catalog."""
        self.ensure_layer(spark, layer)
        self._show(spark, layer, table, self.parts(spark, layer, table))

    def _show(self, spark: SparkSession, layer: str, table: str, parts: list[Part]) -> None:
        folders = ",".join(p.folder for p in parts)
        spark.sql(f"CREATE OR REPLACE VIEW {_quote(self.table_name(layer, table))} AS "
                  f"SELECT * FROM {self.fmt}.`{self.layer_folder(layer)}/{table}/{{{folders}}}`"
                  + (" WITH (mergeSchema = 'true')" if self.merge_schema else ""))

    def _bucketed_name(self, layer: str, table: str, folder: str) -> str:
        return f"{self.table_name(layer, table)}_{folder.replace('-', '_')}"

    def write_load(self, df: DataFrame, layer: str, table: str, load_id: str | None = None) -> str:
        """Append ``df`` as one load; repeating a ``load_id`` replaces it.  Returns the load id."""
        load_id = load_id or f"{time.time_ns()}-{uuid.uuid4().hex}"  # ascending, so it is not looked for in earlier loads
        self.write(df.withColumn(LOAD_ID, F.lit(load_id)), layer, table, mode="append", load_id=load_id)
        return load_id

    def read_load(self, spark: SparkSession, layer: str, table: str, *load_ids: str) -> DataFrame:
        """Rows that one or more loads wrote, without the load id."""
        parts = [p for p in self.parts(spark, layer, table) if any(map(p.may_hold, load_ids))]
        if not parts:
            raise LookupError(f"no load {', '.join(load_ids)} in {self.table_name(layer, table)}")
        rows = self._load(spark, layer, table, parts)
        return (rows.where(F.col(LOAD_ID).isin(*load_ids)) if any(p.upto for p in parts) else rows).drop(LOAD_ID)


def scratch_warehouse(spark: SparkSession, name: str, env: str = "dev") -> Warehouse:
    """A fresh, private warehouse for one run of a job, under the shared folder.

    The database prefix is unique, so tables of earlier runs in the same
    session are never seen.
    """
    return Warehouse(root=run_folder(spark, name), env=env, prefix=f"r{uuid.uuid4().hex[:10]}_")
