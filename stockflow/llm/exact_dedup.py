"""Exact deduplication of texts that differ in white space at most.

The work never depends on how often one text repeats. Each task first combines
the copies it holds, so a text that fills a third of all rows leaves a task as a
few rows. Those rows meet by digest and salt, and the winners of all salts meet
by digest. Every stage groups by the full text beside its digest, so texts merge
only where they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text import whole, without_ids


def normalised(text: Column) -> Column:
    """The text without spaces, tabs and line breaks; NULL counts as empty."""
    return F.regexp_replace(whole(text), "[\\x20\\x09-\\x0D]+", "")


def content_digest(content: Column) -> Column:
    """SHA-256 as bytes, declared never NULL so that joins on it add no filter that hashes again."""
    return F.coalesce(F.unhex(F.sha2(content, 256)), F.lit(b""))


# The preferred row has the longest text, then the smallest id; a NULL id comes
# last. One decimal holds both, so the aggregate buffer is flat and Spark combines
# by hashing instead of sorting texts. 2**63 less the id is positive, and below 2**65.
PREFERENCE = """
    cast(char_length(coalesce(text, '')) * 36893488147419103232BD
         + coalesce(9223372036854775808BD - doc_id, 0BD) as decimal(38, 0))"""
PREFERRED_ID = """
    if(preference % 36893488147419103232BD > 0,
       cast(9223372036854775808BD - preference % 36893488147419103232BD as bigint), null)"""


def combine_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id``, ``group_size``.

    ``docs`` needs ``doc_id`` and ``text``. ``salts`` is how many tasks share the
    rows of one text before its winners are combined.
    """
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
        normalised(F.col("text")).alias("content"),
        F.expr(PREFERENCE).alias("preference"),
    ).withColumn("digest", content_digest(F.col("content")))
    salted = rows.groupBy("digest", "content", "salt").agg(
        F.count("*").alias("copies"), F.max("preference").alias("preference")
    )
    groups = salted.groupBy("digest", "content").agg(
        F.sum("copies").alias("group_size"), F.max("preference").alias("preference")
    )
    return groups.select("digest", F.expr(PREFERRED_ID).alias("keep_id"), "group_size")


def mark_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per document: which row of its group stays, and whether it is that row.

    Of equal texts the one with the most characters in its original form stays,
    then the one with the smallest id. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space). NULL, empty and blank texts form one group. Rows that repeat an id
    and its text count as copies, and all of them carry the flag of that id. An
    empty table gives an empty result; other columns are ignored.
    """
    digests = docs.select("doc_id", content_digest(normalised(F.col("text"))).alias("digest"))
    return digests.join(combine_copies(docs, salts), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The rows of ``docs`` whose text no preferred row repeats, with all columns.

    Rows are told apart by ``doc_id``. Where several share an id, or have none, all of them
    stay as soon as one has to, so no text is ever lost; some copies may then remain. An
    empty table gives an empty result.
    """
    kept = mark_copies(docs, salts).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    return without_ids(docs, kept.where("not kept"))
