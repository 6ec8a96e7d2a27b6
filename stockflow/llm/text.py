"""Column expressions for texts whose white space and case are plain ASCII."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def whole(text: Column) -> Column:
    """The text, or the empty text for NULL."""
    return F.coalesce(text, F.lit(""))


def split_lines(text: Column) -> Column:
    """All lines between line feeds; an empty or NULL text is one empty line."""
    return F.split(whole(text), "\n", -1)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is.

    Texts of plain ASCII take the built-in ``lower``, which is much faster.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same line."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def digest_pair(text: Column) -> list[Column]:
    """Two 64-bit hashes of a text, which together identify it."""
    return [F.xxhash64(text).alias("digest_a"), F.xxhash64(F.lit("second"), text).alias("digest_b")]


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id``, NULL included, isn't in ``dropped``, with all columns."""
    docs, dropped = docs.alias("docs"), dropped.select("doc_id").alias("dropped")
    return docs.join(dropped, F.col("docs.doc_id").eqNullSafe(F.col("dropped.doc_id")), "left_anti")
