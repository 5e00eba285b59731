"""Licence scan: a trained classifier names each paragraph's licence family, and templates confirm it.

A multinomial logistic regression over hashed single words and word pairs learns from a
table of notices, from notices of licences outside the table (family ``unknown``) and from
ordinary paragraphs (``none``).  A family counts only if its probability reaches the level
that most shortened notices still reach, and if most word pairs of one of its notices stand
in the paragraph; else the licence is ``unknown``.

All of it runs as built-in column functions and Spark's own classifier, in one pass without
a shuffle of the documents.

Defined results: a paragraph is a line.  Null and empty texts have none.  Rows come only
for paragraphs with a licence.  Repeated documents give repeated rows.  Ordinary
paragraphs are taken from at most ``most_background`` documents, first by hash of their id;
without documents, the made-up ones do.  Other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices by which texts state their licence.
NOTICES = {
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "mit": ("Released under the MIT License.", "MIT License", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU GPL v3 or later.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Released under the BSD License.", "Licensed under the BSD 3-Clause License."),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "public-domain": ("This is free and unencumbered software released into the public domain.", "Dedicated to the public domain under CC0 1.0."),
}
#: Made-up notices of licences that the table doesn't have, and ordinary sentences.
OTHER_NOTICES = ("Licensed under the Harbour Source License, version 7.", "This work is licensed under the terms of the Example Studio Agreement.",
                 "Released under the Lantern License.", "Licensed under the Blue Door License.", "Licensed under the Old Mill Public License, Version 1.1.",
                 "This file is licensed under the Quarry Commercial License.", "See the license for this.", "All rights reserved. Use is subject to the licence terms of the vendor.")
ORDINARY = ("The river rose in spring and the meadow was under water for a week.", "She keeps the original version of the letter in a general store.",
            "Der Hund lief durch den Garten und kam erst am Abend zurück.", "Le marché ouvre à huit heures et ferme à midi.", "El tren llega tarde y la gente espera en la calle.",
            "They released the results in version two of the public report.", "He works under the old bridge and sells free maps.", "")
LICENCE_WORDS = r"(?i)licen[cs]|copyright|permi|redistribut|public domain|warrant"


def words_of(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def with_features(paragraphs: DataFrame) -> DataFrame:
    """Add ``pairs``, the word pairs of ``paragraph``, and the hashed ``features``."""
    words = NGram(n=2, inputCol="words", outputCol="pairs").transform(paragraphs.withColumn("words", words_of(F.col("paragraph"))))
    return (HashingTF(numFeatures=1 << 12, binary=True, inputCol="terms", outputCol="features")
            .transform(words.withColumn("terms", F.concat("words", "pairs"))).drop("words", "terms"))


def paragraphs_of(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """A row for each line of each text: id, its number and ``paragraph``."""
    return docs.select(F.col(id_column), F.posexplode(F.split(F.col(text_column), "\n")).alias("number", "paragraph")).where(F.trim("paragraph") != "")


def nameless_notices() -> list[str]:
    """The table's notices with every word that only one family uses replaced: licence language that names no known licence."""
    split = {f: [re.findall(r"[A-Za-z0-9]+", n) for n in notices] for f, notices in NOTICES.items()}
    families = Counter(w for notices in split.values() for w in {w.lower() for n in notices for w in n})
    return [" ".join(w if families[w.lower()] > 1 else "othername" for w in n) for notices in split.values() for n in notices]


class LicenceModel:
    """The fitted classifier, its families in order, and the least probability each must reach."""

    def __init__(self, classifier: LogisticRegressionModel, families: list[str], least: dict[str, float]):
        self.classifier, self.families, self.least = classifier, families, least


def fit(docs: DataFrame, most_background: int = 200, id_column: str = "doc_id", text_column: str = "text") -> LicenceModel:
    """Train on the notices and on ordinary paragraphs of some documents."""
    spark = docs.sparkSession
    families = ["none", "unknown", *NOTICES]
    known = [(families.index(f), n) for f, notices in NOTICES.items() for n in notices]
    rows = [*known, *((1, n) for n in (*OTHER_NOTICES, *nameless_notices())), *((0, n) for n in ORDINARY)]
    background = paragraphs_of(docs.select(id_column, text_column).orderBy(F.xxhash64(id_column), id_column).limit(most_background), id_column, text_column)
    ordinary = background.where(~F.col("paragraph").rlike(LICENCE_WORDS)).select(F.lit(0).alias("label"), "paragraph")
    notices = spark.createDataFrame(rows, "label int, paragraph string")
    training = with_features(notices.withColumn("weight", F.lit(20.0)).unionByName(ordinary.withColumn("weight", F.lit(1.0))).coalesce(1))
    classifier = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4, family="multinomial", weightCol="weight").fit(training.select("features", "label", "weight"))
    # How sure the classifier still is of notices that lack every fifth word.
    shortened = spark.createDataFrame(known, "label int, whole string").select(
        "label", F.array_join(F.filter(F.split("whole", " "), lambda w, k: k % 5 != 4), " ").alias("paragraph"))
    sure = (classifier.transform(with_features(shortened)).select("label", vector_to_array("probability")[F.col("label")].alias("p"))
            .groupBy("label").agg(F.min("p").alias("p")).collect())
    return LicenceModel(classifier, families, {families[r["label"]]: min(0.5, r["p"]) for r in sure})


def confirmed(pairs: Column, family: Column) -> Column:
    """Whether three fifths of the word pairs of one of the family's notices are among ``pairs``."""
    found = F.lit(False)
    for name, notices in NOTICES.items():
        def shares(notice: str) -> Column:
            words = words_of(F.lit(notice))
            own = F.transform(F.slice(words, 1, F.size(words) - 1), lambda w, k: F.concat_ws(" ", w, F.get(words, k + 1)))
            return F.size(F.array_intersect(own, pairs)) >= 0.6 * F.size(F.array_distinct(own))
        any_notice = shares(notices[0])
        for notice in notices[1:]:
            any_notice = any_notice | shares(notice)
        found = F.when(family == name, any_notice).otherwise(found)
    return found


def find_licences(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Paragraphs that state a licence: id, number, family, predicted (before confirmation), probability, paragraph."""
    judged = model.classifier.transform(with_features(paragraphs_of(docs, id_column, text_column))).where("prediction != 0")
    names = F.array(*map(F.lit, model.families))
    least = F.create_map(*(F.lit(x) for pair in model.least.items() for x in pair))
    found = judged.select(id_column, "number", "paragraph", "pairs", F.get(names, F.col("prediction").cast("int")).alias("predicted"),
                          F.array_max(vector_to_array("probability")).alias("probability"))
    sure = F.coalesce(F.col("probability") >= least[F.col("predicted")], F.lit(False)) & confirmed(F.col("pairs"), F.col("predicted"))
    return found.select(id_column, "number", F.when(sure, F.col("predicted")).otherwise("unknown").alias("family"), "predicted", "probability", "paragraph")
