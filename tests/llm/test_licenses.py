import pytest
from pyspark.sql import functions as F

from shoplake.llm import licenses
from shoplake.llm.licenses import STATEMENTS, find_licenses


def test_notices_are_found_among_ordinary_text(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    planted = [(10 ** 6 + k, f"Tion nd the.\n{text}\nEres of.", family)
               for k, (family, text) in enumerate((f, t) for f, texts in STATEMENTS.items() for t in texts)]
    more = spark.createDataFrame(planted, "doc_id long, text string, family string")
    found = find_licenses(docs.union(more.select("doc_id", "text"))).toPandas()
    got = found[found["doc_id"] >= 10 ** 6].set_index("doc_id")
    assert (got["paragraph"] == 1).all()
    right = sum(got["family"].get(i) == family for i, _, family in planted)
    assert right >= 0.9 * len(planted)
    notices = docs.where(F.col("text").rlike("(?i)licen[sc]e|rights reserved")).select("doc_id").toPandas()["doc_id"]
    assert set(found["doc_id"][found["doc_id"] < 10 ** 6]) == set(notices)


def test_odd_and_missing_documents(odd_documents, no_documents):
    assert find_licenses(odd_documents).collect() == []
    assert find_licenses(no_documents).collect() == []


HEADERS = {
    "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "lgpl": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "agpl": """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU Affero General Public License as
// published by the Free Software Foundation, either version 3 of the
// License, or (at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0.""",
}


def test_usual_headers_wrapped_over_lines(spark, sf001):
    ordinary = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    long = " ".join(["Tion nd the eres of."] * 20_000)
    rows = [(-1 - i, f"Tion nd the.\n\n{text}\n\nEres of.") for i, text in enumerate(HEADERS.values())]
    rows += [(-100, "Dual use: released under the MIT License\nor licensed under the Apache License, Version 2.0."),
             (-101, f"{HEADERS['gpl']}\n#\n{HEADERS['lgpl']}"), (-102, f"{long}\n{HEADERS['bsd']}\n{long}"), (-103, HEADERS["mit"]), (-103, HEADERS["mit"])]
    found = find_licenses(ordinary.union(spark.createDataFrame(rows, ordinary.schema))).where("doc_id < 0").select("doc_id", "family").collect()
    want = [(-1 - i, family) for i, family in enumerate(HEADERS)]
    want += [(-100, "apache"), (-100, "mit"), (-101, "gpl"), (-101, "lgpl"), (-102, "bsd"), (-103, "mit"), (-103, "mit")]
    assert sorted(map(tuple, found)) == sorted(want)


def test_all_paragraphs_are_learned_from(spark):
    # Made-up documents: far more than a model needs, each with three paragraphs, two of them alike everywhere.
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('This is the work.\nA copy of ', id, ' in the source.\nThis is the work.') AS text")
    rows = licenses.training_rows(licenses.featured_paragraphs(docs)).toPandas()
    learned = rows[rows["weight"] % 1 == 0]  # not the known statements alone, whose weight is a fraction here
    assert learned["weight"].sum() == 3 * 4000
    assert abs(learned["weight"][learned["label"].isna()].sum() / (3 * 4000) - 0.2) < 0.02
