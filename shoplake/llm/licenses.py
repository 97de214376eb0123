"""Find licence notices in documents, paragraph by paragraph, with DataFrame functions and MLlib only.

A multinomial logistic regression over the words and word pairs of a paragraph
tells licence families from ordinary text.  It learns from the statements
below, alone and inside paragraphs of the collection, and from all ordinary
paragraphs as the class ``unknown``, but for a fifth.  These, which it has not seen,
set how sure it must be that a paragraph states a licence.  Then every family of
which the paragraph holds most of a statement is reported.  Statements of different
families can be nearly alike; the family counts whose statement fits best, and all of
those that fit equally well.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import materialize

#: How licences are stated, by family; the short forms stand alone in real notices.
STATEMENTS = {
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Licensed under the BSD license.",
        "This source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "mpl": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ],
}
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *STATEMENTS]
#: Share of unseen ordinary paragraphs that may pass as a licence before comparison.
FALSE_ALARMS = 0.001
#: Bounds of the certainty that this asks for; the upper one holds if few paragraphs could be tried.
LEAST_CERTAINTY, MOST_CERTAINTY = 0.5, 0.95
#: Share of a statement's words and word pairs that a paragraph must hold.
CONFIRMED = 0.8
#: A line break within a sentence: text goes on in the next line, perhaps after comment marks.
WRAPPED = r"(?<=[^\s.!?])[ \t]*\r?\n(?=[^\p{L}\p{N}\r\n]*[\p{L}\p{N}])"


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (its number from 0) and ``line`` of each paragraph that has text, its wrapped lines joined.

    A paragraph ends at a line without letters or digits and where a line ends with a sentence.
    """
    return (docs.select("doc_id", F.posexplode(F.split(F.regexp_replace("text", WRAPPED, " "), r"[\r\n]+")).alias("paragraph", "line"))
            .where(F.trim("line") != ""))


def terms(line: Column) -> Column:
    """Distinct words and word pairs of a paragraph, in lower case."""
    words = F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(F.concat(words, pairs)))


def statement_terms(text: str) -> list[str]:
    """The terms of a known statement, which is plain ASCII."""
    words = re.findall("[a-z0-9]+", text.lower())
    return sorted({*words, *map(" ".join, zip(words, words[1:]))})


#: All terms of known statements, each at the place it has in feature vectors.
KNOWN_TERMS = sorted({t for texts in STATEMENTS.values() for text in texts for t in statement_terms(text)})


def with_features(rows: DataFrame) -> DataFrame:
    """``rows`` with a vector of those of their ``terms`` that occur in known statements.

    What other terms say is said by the absence of these, so the vectors stay
    a few hundred wide.
    """
    return CountVectorizerModel.from_vocabulary(KNOWN_TERMS, inputCol="terms", outputCol="features").transform(rows)


def featured_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` and ``features`` of each paragraph that has text."""
    return with_features(paragraphs(docs).withColumn("terms", terms(F.col("line")))).select("doc_id", "paragraph", "features")


def known_terms(features: str) -> Column:
    """Places in ``KNOWN_TERMS`` of the terms that a feature vector holds."""
    return F.unwrap_udt(features)["indices"]


def statements(spark: SparkSession) -> DataFrame:
    """``label``, ``number`` and ``line`` of each known statement."""
    rows = [F.struct(F.lit(FAMILIES.index(family)).alias("label"), F.lit(text).alias("line"))
            for family, texts in STATEMENTS.items() for text in texts]
    return (spark.range(1).select(F.posexplode(F.array(*rows)).alias("number", "s"))
            .select("s.label", "number", "s.line"))


def statement_shares(held: Column) -> dict[tuple[str, frozenset[str]], Column]:
    """For each known statement, by family and terms, the share of these that a paragraph's ``known_terms`` hold."""
    known = {(family, frozenset(statement_terms(text))) for family, texts in STATEMENTS.items() for text in texts}
    return {(family, own): F.size(F.array_intersect(held, F.array(*[F.lit(KNOWN_TERMS.index(t)) for t in sorted(own)]))) / len(own)
            for family, own in sorted(known, key=lambda k: (k[0], sorted(k[1])))}


def confirmed_families(shares: Column) -> Column:
    """``label`` and ``statement_share`` of each family of which a paragraph holds most of a statement, from its ``statement_shares``."""
    numbers = {key: i for i, key in enumerate(statement_shares(F.array()))}
    found = []
    for label, family in enumerate(STATEMENTS, 1):
        fitting = []
        for (name, own), i in numbers.items():
            if name == family:
                # Statements that would confirm this one too.
                rivals = [j for (other, others), j in numbers.items() if other != family and len(own & others) >= CONFIRMED * len(own)]
                best = [shares[i] >= shares[j] for j in rivals]
                fitting.append(F.when(reduce(Column.__and__, best, shares[i] >= CONFIRMED), shares[i]).otherwise(0.0))
        share = F.greatest(*fitting) if fitting[1:] else fitting[0]
        found.append(F.struct(F.lit(label).alias("label"), share.alias("statement_share")))
    return F.filter(F.array(*found), lambda f: f["statement_share"] > 0)


def training_rows(featured: DataFrame) -> DataFrame:
    """``label`` (null for ordinary text kept for calibration), ``features`` and ``weight`` to learn from.

    All paragraphs of ``featured`` count that state no licence; equal ones make one row
    that weighs as much.  By a hash, a fifth is kept for calibration and two fifths get a
    statement added.
    """
    known = materialize(statements(featured.sparkSession).withColumn("added", terms(F.col("line"))))
    count = sum(map(len, STATEMENTS.values()))
    dealt = F.pmod(F.xxhash64("doc_id", "paragraph"), F.lit(5 * count))
    use = F.when(dealt < count, -2).when(dealt < 3 * count, dealt % count).otherwise(-1).alias("number")
    # Stored first, so that shares are worked out once for equal paragraphs, not for each.
    ordinary = materialize(featured.groupBy("features", use).agg(F.count(F.lit(1)).cast("double").alias("weight")))
    ordinary = materialize(ordinary.where(F.greatest(*statement_shares(known_terms("features")).values()) < 0.5))
    held = F.transform(known_terms("features"), lambda i: F.element_at(F.array(*map(F.lit, KNOWN_TERMS)), i + 1))
    mixed = with_features(ordinary.join(F.broadcast(known), "number").select(
        "label", F.array_union(held, "added").alias("terms"), "weight"))
    # Statements that stand alone weigh as much as all ordinary text together.
    total = ordinary.agg(F.sum("weight")).first()[0] or 0
    alone = with_features(known.select("label", F.col("added").alias("terms"), F.lit(max(100.0, total / count)).alias("weight")))
    plain = ordinary.where("number < 0").select(F.when(F.col("number") == -1, 0).alias("label"), "features", "weight")
    return plain.union(mixed.select(plain.columns)).union(alone.select(plain.columns))


def train(featured: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the probability from which a licence prediction counts."""
    rows = materialize(training_rows(featured))
    model = LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-4, maxIter=20).fit(rows.where("label is not null"))
    # One column is all that later steps read, so the model runs once per paragraph.
    model = model.setRawPredictionCol("").setPredictionCol("")
    # Counted by ten thousandths, so that no task holds all certainties.
    certainty = F.ceil((1 - vector_to_array("probability")[0]) * 10_000) / 10_000
    unseen = model.transform(rows.where("label is null")).groupBy(certainty.alias("certainty")).agg(F.sum("weight").cast("long").alias("n"))
    least = unseen.agg(F.percentile("certainty", 1 - FALSE_ALARMS, F.col("n"))).first()[0]
    return model, min(max(LEAST_CERTAINTY, least or 0), MOST_CERTAINTY)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per paragraph and licence it states: ``doc_id``, ``paragraph``, ``family``, ``probability``, ``statement_share``.

    ``probability`` is that of the family alone, so families stated together share it.
    Documents without a notice, null and blank texts give no row; repeated
    documents give their rows again.  Only ``doc_id`` and ``text`` are read.
    """
    featured = materialize(featured_paragraphs(docs))
    model, least = train(featured)
    scored = model.transform(featured).select("doc_id", "paragraph", "features", vector_to_array("probability").alias("chances"))
    # Arrays of one or no element, so that the shares are only worked out for likely paragraphs.
    likely = scored.select("doc_id", "paragraph", F.inline(F.when(
        1 - F.col("chances")[0] >= least, F.array(F.struct(known_terms("features").alias("held"), "chances")))))
    compared = likely.withColumn("shares", F.array(*statement_shares(F.col("held")).values()))
    found = compared.select("doc_id", "paragraph", "chances", F.inline(confirmed_families(F.col("shares"))))
    names = F.array(*map(F.lit, FAMILIES))
    return found.select("doc_id", "paragraph", names[F.col("label")].alias("family"), F.col("chances")[F.col("label")].alias("probability"),
                        "statement_share")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
