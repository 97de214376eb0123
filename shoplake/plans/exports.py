"""Round trip of a text-heavy table through a CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from ..sources.export import export_csv, read_export
from ..sources.raw import load_sources
from ..sources.schemas import REVIEWS


# Expected rows: the review extract itself, exactly.
EXPORT_TABLE_CSV_SQL = "SELECT * FROM shop_reviews"


def export_table_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the raw reviews as CSV and read them back with the same schema.

    Line breaks (LF and CRLF), tabs, quotes, backslashes, emoji and spaces
    survive; an empty string stays empty and null stays null.
    """
    path = out_dir or f"{run_folder(spark, 'reviews_export')}/shop_reviews.csv"
    export_csv(load_sources(spark, source_dir).reviews, path)
    return read_export(spark, path, REVIEWS)
