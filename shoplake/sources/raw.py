"""Readers for the raw extracts.

In production each extract is a comma-separated text file (or a folder of
them) with a header; fields bind to the declared schema by position and a cell
that does not parse becomes null while its row stays.  The same extracts may
also arrive as Parquet, which binds by name.  Either way the schema is
declared, never inferred.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import MULTILINE_SOURCES, SOURCE_SCHEMAS, raw_table_name

# Marker that never occurs in data.  Readers use it as the null token, so an
# unquoted empty field still reads as null while a quoted "" reads as an empty
# string; writers keep the default (null as an empty field).
NO_NULL_TOKEN = "\u0000\u2400null\u2400\u0000"

# CSV options shared by readers and writers: quotes inside a field are doubled,
# and spaces around values are data, not padding.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema, multiline: bool = False,
             **options: str) -> DataFrame:
    """Typed CSV scan: header skipped, fields bound by position, bad cells null.

    ``multiline`` lets quoted fields hold line breaks; such files are read
    one task per file, so only sources that need it should set it.
    """
    opts = {**CSV_OPTIONS, "nullValue": NO_NULL_TOKEN, "multiLine": str(bool(multiline)).lower(),
            **options}
    return spark.read.options(**opts).schema(schema).csv(path)


def read_extract(spark: SparkSession, path: str, source: str, fmt: str = "csv",
                 **options: str) -> DataFrame:
    """Read one raw extract of ``source`` (``orders``, ``reviews``, ...) at ``path``."""
    schema = SOURCE_SCHEMAS[source]
    if fmt == "csv":
        multiline = source in MULTILINE_SOURCES
        df = read_csv(spark, path, schema, multiline=multiline, **options)
        # A multi-line file is read by one task; spread its rows before any further work.
        return df.repartition(spark.sparkContext.defaultParallelism) if multiline else df
    return spark.read.format(fmt).options(**options).schema(schema).load(path)


def read_csv_by_name(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read an extract of ``source`` whose header, not the order of its fields, says what its columns are.

    Known columns come first, in their declared order and types; those that the
    extract lacks are null, and so are cells that do not parse.  Further columns
    follow as text.  All files of one extract have the same header.
    """
    options = {**CSV_OPTIONS, "nullValue": NO_NULL_TOKEN, "multiLine": str(source in MULTILINE_SOURCES).lower()}
    rows, schema = spark.read.options(**options).csv(path), SOURCE_SCHEMAS[source]
    known = [(F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType))
             .alias(f.name) for f in schema]
    return rows.select(*known, *[f"`{c}`" for c in rows.columns if c not in schema.names])


def extract_path(source_dir: str, source: str, fmt: str = "parquet") -> str:
    """Conventional location of an extract inside a landing folder."""
    return f"{source_dir.rstrip('/')}/{raw_table_name(source)}.{fmt}"


class Sources:
    """The seven raw extracts as DataFrames (``orders``, ``order_items``, ...).

    Built either from given DataFrames or from a loader; a loaded extract is
    read on first use, so a job touching two tables lists only those two.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(SOURCE_SCHEMAS)
        if unknown:
            raise TypeError(f"unknown sources: {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self._loader is None:
                raise AttributeError(f"source {name} was not given")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_SCHEMAS}


def read_source(spark: SparkSession, source_dir: str, source: str,
                fmt: str = "parquet") -> DataFrame:
    """Read the extract ``shop_<source>.<fmt>`` from ``source_dir`` with its declared schema."""
    return read_extract(spark, extract_path(source_dir, source, fmt), source, fmt)


def load_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Sources:
    """All seven extracts found in ``source_dir`` as ``shop_<name>.<fmt>``, each read on first use."""
    return Sources(loader=lambda name: read_source(spark, source_dir, name, fmt))
