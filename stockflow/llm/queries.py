"""Ready-made jobs over a folder of Parquet tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import exact_dedup, line_dedup, line_quality, packing, pieces, pii, quality, search, simhash, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to piece ids, decode them, and say whether the text came back."""
    model = pieces.PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_and_verify(_table(spark, folder, "documents"), model)
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "restored")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a third of the labelled ones is held out."""
    docs, held_out = _table(spark, folder, "documents"), _fold(3) == 1
    labelled = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_quality(docs, quality.fit_quality(docs, labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in ``spark.stockflow.pseudonymKey``; a public one where it is unset, for trials only."""
    return spark.conf.get("spark.stockflow.pseudonymKey", "trial key, not a secret")


def mask_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for its personal data."""
    return pii.pseudonymise(_table(spark, folder, "documents"), pseudonym_key(spark))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses to later documents, and a digest of the rest."""
    rows = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document, and a digest of its text without frequent lines."""
    rows = line_quality.judge_documents(_table(spark, folder, "documents"))
    return rows.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model that leaves a fifth of the labelled documents out."""
    return toxicity.fit_toxicity(docs, labels.where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labelled ones is held out."""
    docs = _table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(docs, _table(spark, folder, "labels")))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every group of texts that differ in white space only."""
    return exact_dedup.mark_copies(_table(spark, folder, "documents"))


def digest_pieces(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return digest_pieces(packing.pack_documents(_table(spark, folder, "documents")))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
