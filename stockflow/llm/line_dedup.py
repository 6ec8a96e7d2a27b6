"""Line deduplication across documents, returned as bitmaps.

Long lines are reduced to digests once. The digests are range-partitioned with
their document, so even a line that a third of all documents hold is spread over
many tasks. Each task sorts its rows by line, document and position and streams over
them: the first occurrence of a line in a document counts that document. The result
is a bitmap for each document that says which of its lines stay; no text is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.text import digest_pair, line_key, split_lines
from stockflow.session import StagedTables

KEY = ["digest_a", "digest_b"]


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Digest and position of every line of at least ``min_chars`` characters."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("position", "line"))
    long = lines.where(F.char_length("line") >= min_chars).select("doc_id", "position", line_key(F.col("line")).alias("key"))
    return long.where(F.char_length("key") >= min_chars).select("doc_id", "position", *digest_pair(F.col("key")))


def line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Bitmaps of the lines that each document keeps.

    A line counts by its key: stripped of blanks at both ends, with A to Z
    lower-cased. Keys of at least ``min_chars`` characters that at least
    ``min_docs`` documents hold stay in the document with the largest id only.

    Returns ``doc_id``, ``n_dropped`` and ``kept``, a map from line number
    divided by 64 to 64 bits; stretches that keep every line are left out, and so
    are documents that do. Documents without an id take no part. Ids
    must be unique, but whole rows may repeat.
    """
    staged = StagedTables(docs.sparkSession, "lines")
    lines = staged.write(_long_lines(docs, min_chars))
    # The range covers the document too, so the rows of one line can lie in many
    # partitions, and the window needs no other shuffle, only the sort by position.
    in_document = Window.partitionBy(*KEY, "doc_id").orderBy("position")
    occurrences = lines.repartitionByRange(*KEY, "doc_id").withColumn("occurrence", F.row_number().over(in_document))
    repeated = staged.write(
        occurrences.where("occurrence = 1")
        .groupBy(*KEY)
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("stays_in"))
        .where(F.col("n_docs") >= min_docs)
        .select(*KEY, "stays_in")
    )
    dropped = lines.join(repeated, KEY).where("doc_id <> stays_in").select("doc_id", "position").distinct()
    block = F.floor(F.col("position") / 64).cast("int")
    bit = F.expr("shiftleft(1L, position % 64)")
    return (
        dropped.groupBy("doc_id", block.alias("block"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"), F.count("*").alias("n"))
        .groupBy("doc_id")
        .agg(F.sum("n").alias("n_dropped"), F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("kept"))
    )


def kept_lines(text: Column, kept: Column) -> Column:
    """The lines of ``text`` that a bitmap leaves, joined by line feeds."""

    def stays(_: Column, position: Column) -> Column:
        bits = F.coalesce(F.try_element_at(kept, F.floor(position / 64).cast("int")), F.lit(-1).cast("bigint"))
        return F.getbit(bits, position % 64) == 1

    return F.array_join(F.filter(split_lines(text), stays), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Every document with its remaining lines as ``kept_text``.

    Returns ``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``kept_text``. A
    NULL or empty text is one empty line; a document that loses every line has
    an empty text.
    """
    marks = line_bitmaps(docs, min_chars, min_docs)
    rows = docs.select("doc_id", "text").join(marks, "doc_id", "left")
    text = F.coalesce("text", F.lit(""))
    return rows.select(
        "doc_id",
        F.size(split_lines(text)).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("n_dropped").isNull(), text).otherwise(kept_lines(text, F.col("kept"))).alias("kept_text"),
    )
