"""Cleaning a corpus and packing it into training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last one returns the packed pieces. ``folder`` holds the
tables that a stage needs besides its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm import exact_dedup, packing, pii, queries, simhash, toxicity
from stockflow.session import StagedTables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that score as toxic."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, max_bits=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pii.pseudonymise(docs, queries.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return queries.digest_pieces(packing.pack_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, writing what each one keeps."""
    staged = StagedTables(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged.write(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
