"""One spelling per city, whatever its case, white space or accents."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spellings(city: str) -> Column:
    """The ``clean`` spelling (lower case, composed, single blanks) and the ``plain`` one, which lacks accents."""
    @F.pandas_udf("clean string, plain string")
    def spelt(cities):
        clean = cities.map(lambda c: unicodedata.normalize("NFC", " ".join(c.lower().split())))
        plain = clean.map(lambda c: "".join(x for x in unicodedata.normalize("NFD", c)
                                            if not unicodedata.category(x).startswith("M")))
        return pd.DataFrame({"clean": clean, "plain": plain})

    return spelt(city)


def standard_city_names(places: DataFrame) -> DataFrame:
    """``city`` for each distinct (``state``, ``raw_city``) of ``places``, with its ``row_count``.

    Within a state, spellings that differ only in case, white space or accents
    name one city; its name is the clean spelling of most rows, the last one in
    code point order on ties.  A null state is a state of its own; null cities
    are left out.  Only distinct spellings, not rows, are normalised and joined.
    """
    raw = (places.where("raw_city is not null").groupBy("state", "raw_city").agg(F.count("*").alias("row_count"))
           .withColumn("spelt", spellings("raw_city")).select("*", "spelt.*").drop("spelt"))
    votes = raw.groupBy("state", "plain", "clean").agg(F.sum("row_count").alias("votes"))
    names = votes.groupBy("state", "plain").agg(F.max(F.struct("votes", "clean")).alias("best"))
    a, b = raw.alias("a"), names.alias("b")
    same = F.col("a.state").eqNullSafe(F.col("b.state")) & (F.col("a.plain") == F.col("b.plain"))
    return a.join(b, same).select("a.state", "a.raw_city", F.col("b.best.clean").alias("city"), "a.row_count")


def with_standard_city(rows: DataFrame, names: DataFrame, state: str, city: str) -> DataFrame:
    """``rows`` with the text of ``city`` replaced by its standard name; a null city stays null."""
    a, b = rows.alias("a"), names.alias("b")
    same = F.col(f"a.{state}").eqNullSafe(F.col("b.state")) & (F.col(f"a.{city}") == F.col("b.raw_city"))
    return a.join(b, same, "left").select(*[F.col("b.city").alias(c) if c == city else F.col(f"a.{c}") for c in rows.columns])
