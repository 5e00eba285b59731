"""Raw documents to training windows: filter, deduplicate, decontaminate, mask and pack.

Each stage takes the session, the documents left so far and the folder of raw tables, and
calls one operator of ``aqueduct.llm``.  Every stage but the last returns the columns of
``documents``.  ``run`` applies them in order and keeps each result in the shared folder,
so a stage never depends on what executors still hold of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.llm import decontamination, jaccard, packing, personal_data, quality
from aqueduct.llm.jobs import GOOD_ENOUGH, table, tokenizer_file
from aqueduct.plans import storage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is too low."""
    model = quality.fit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return quality.score_documents(docs, model).where(F.col("score") >= GOOD_ENOUGH).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id."""
    found = jaccard.similar_documents(docs, words=5, percent=80)
    return docs.join(found.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote ten words or more of a benchmark item."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; the length follows the new text."""
    masked = personal_data.find_personal_data(docs, masked=True)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training windows, with their token ids."""
    # Workers that served all stages hold much already, so this one keeps few words.
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end=2, kept_pieces=100_000)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the whole table of documents."""
    docs, folder = table(spark, sf_dir, "documents"), storage.run_folder(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = spark.read.parquet(storage.write_table(stage(spark, docs, sf_dir), f"{folder}/{k}"))
    return docs
