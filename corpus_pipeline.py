"""From raw documents to packed training sequences, in five stages.

``STAGES`` names the steps in order. Each takes ``(spark, docs, data_dir)``, and its
result is written before the next one reads it. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import language, near_duplicates, packing, quality, secrets
from airshed.llm.queries import GOOD, vocabulary
from airshed.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that resemble one of the labelled languages; texts without a letter go.

    Without any labelled language, all texts with a letter stay.
    """
    model = language.train(docs)
    return docs.where(language.resembles(model, language.least_score(model, docs)))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the classifier, trained on all labels, rates as good."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality.rater(model)("text") >= GOOD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest doc_id.

    Of several with that doc_id, a hash of the text decides.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = near_duplicates.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    kept = found.where("kept").select(F.col("doc_id").alias("kept_row")).distinct()
    return docs.join(kept, row == F.col("kept_row"), "left_semi").dropDuplicates(["doc_id", "text"])


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of tokens."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("without_near_duplicates", without_near_duplicates),
    ("without_secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
