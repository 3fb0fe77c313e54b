"""The corpus operators over the tables of a folder, with production settings.

Each function takes ``(spark, data_dir)`` and returns one row per document, page,
vector or piece.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (bpe, embeddings, fingerprints, infill, language, near_duplicates, packing, phrases, quality,
                         secrets, token_counts, toxicity, warc)
from airshed.llm.tables import remainder
from airshed.session import new_run_dir

#: Longest text, in tokens, that the counted model takes.
TOKEN_LIMIT = 2048
#: From this probability on a text counts as good.
GOOD = 0.7


def vocabulary(name: str) -> str:
    """A tokenizer file's path below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    path = vocabulary("byte_bpe_50k.json")
    texts = bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), path), path)
    return texts.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document; a quarter of the labels is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = quality.train(docs, labels.where(~held_out))
    return quality.rate(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                            (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its half-replaced form, and compare it with the next one."""
    return fingerprints.compare_with_next(_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then report what the archive holds of it."""
    archive = warc.Archive(spark, new_run_dir(spark, "warc"))
    archive.write(_table(spark, data_dir, "pages"))
    return archive.pages()


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens and mark those beyond TOKEN_LIMIT."""
    found = token_counts.count_tokens(_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all vectors with a cosine of 0.95 or more."""
    return embeddings.linked_vectors(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose word shingles agree by three quarters or more."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of every document: counts, a digest of the strong ones, and all spans."""
    found = secrets.scan(_table(spark, data_dir, "documents"))
    kinds = F.transform("strong", lambda p: p["kind"])
    counts = [F.size(F.array_remove(kinds, k)).cast("long") for k in range(secrets.STRONG)]
    counts = [(F.size("strong") - n).alias(f"n_{name}") for n, name in zip(counts, secrets.KINDS)]
    return found.select("doc_id", *counts, F.sha2(secrets.as_text(F.col("strong")), 256).alias("base_sha256"),
                        secrets.as_text(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document for toxicity; a fifth of the documents is held out of all training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, labels.where(~held_out), language.train(docs.where(~held_out)))
    return toxicity.rate(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the middle of every document to its end; digests of the new and of the restored text."""
    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def digests(output: pd.Series, form: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"output_sha256": [infill.digest(o) for o in output],
                             "restored_sha256": [hashlib.sha256(infill.restored(o, f)).hexdigest()
                                                 for o, f in zip(output, form)]})

    moved = infill.fill_in_middle(_table(spark, data_dir, "documents"))
    return moved.withColumn("digests", digests("output", "form")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "digests.*")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two and three words."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
