"""Jobs over a folder of raw tables: documents, labels, benchmark, pages and embeddings.

Each job takes the session and the folder, hands whole tables to one operator with the
parameters used in production, and returns its result.  Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqueduct.llm import (bitpacking, clustering, compression_rules, decontamination, jaccard, language_model, licences, neighbours, packing, quality,
                          url_reputation)
from aqueduct.llm import personal_data as pii
from aqueduct.llm.url_reputation import Rule
from aqueduct.plans import storage


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


URL_RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL.

    A page's path ends in the number of the document it shows, so a page counts as bad if
    that document is labelled toxic or of low quality.
    """
    pages = table(spark, folder, "pages")
    labels = table(spark, folder, "labels").select(
        "doc_id", ((F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)).alias("bad"))
    shown = pages.select("url", F.regexp_extract(url_reputation.path_of(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
                         .try_cast("long").alias("doc_id"))
    return url_reputation.judge_urls(pages, shown.join(labels, "doc_id"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Lay all documents out in training windows of up to 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end=2, with_ids=False).drop("ids")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to bit-packed files and read every document back from them."""
    files = storage.run_folder(spark, "token-ids")
    bitpacking.write_ids(table(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"), end=0)
    return bitpacking.read_ids(spark, files, with_ids=False).drop("ids").withColumnRenamed("doc", "doc_id")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find every passage of ten or more benchmark words in all documents, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_matches(docs, table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: F.coalesce(m["item"], F.lit("")))))
    return found.select("doc_id", "n_words", decontamination.hit_words(F.col("matches")).alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"), "matches")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in all documents; counts and digest are of the pattern matches, ``spans`` has all."""
    found = pii.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    counts = [pii.count_of(F.col("base_spans"), kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.as_text(F.col("base_spans")), 256).alias("base_sha256"),
                        pii.as_text(F.col("spans")).alias("spans"))


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the table that training never sees."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == part, F.lit(False))


GOOD_ENOUGH = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model that a fifth of the labels is kept from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, table(spark, folder, "labels").where(~held_out("doc_id", 5, 0)))
    return quality.score_documents(docs, model).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest of every fiftieth."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that a seventh of them is kept from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return language_model.score_texts(docs, ~held_out("doc_id", 7, 2)).withColumn("held_out", held_out("doc_id", 7, 2))


def license_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Find every paragraph of all documents that states a licence, with its family."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return licences.find_licences(docs, licences.fit(docs))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Link documents that share nine tenths of their three-word shingles, and name each one's component."""
    return jaccard.similar_documents(table(spark, folder, "documents"), words=3, percent=90)


def text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its repeats and by how well it compresses."""
    return compression_rules.judge_texts(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Put all embeddings into 16 clusters; each row names its cluster's inertia and the digest of its centroid."""
    vectors, clusters = clustering.cluster(table(spark, folder, "embeddings"))
    digests = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    totals = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
                             digests.alias("centroid_sha256"))
    return vectors.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
