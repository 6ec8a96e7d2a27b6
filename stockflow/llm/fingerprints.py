"""Bottom-k fingerprints of texts.

A fingerprint is the ``k`` smallest hashes of a text's distinct word shingles, in
order. Those of parts merge into that of the whole, and two of them tell how alike
their texts are, how much of one is in the other, and how many shingles there are.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.pii import let
from stockflow.llm.text import BLANKS, ascii_lower, whole

SIZE, SHINGLE = 128, 5
RANGE = 2.0**64


def shingle_hashes(text: Column, shingle: int = SHINGLE) -> Column:
    """A hash of every run of ``shingle`` words, with A to Z in lower case.

    Fewer words are one shingle; NULL, empty and blank texts have none.
    """
    words = F.split(F.btrim(ascii_lower(whole(text)), F.lit(BLANKS)), "[\\x20\\x09-\\x0D]+")

    def hashes(w: Column) -> Column:
        # Words are hashed once each, runs of them from those numbers. Runs cut short by the end are left out.
        runs = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, shingle)]))
        found = F.slice(runs, F.lit(1), F.greatest(F.size(w) - shingle + 1, F.lit(1)))
        return F.when(F.get(w, F.lit(0)) != F.xxhash64(F.lit("")), found).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda x: F.xxhash64(x)), hashes)


def fingerprint(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The ``size`` smallest hashes of the distinct shingles of a whole text."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, shingle))), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_parts(parts: DataFrame, key: str, size: int = SIZE) -> DataFrame:
    """``key`` and the fingerprint of all its parts, given a row ``(key, fingerprint)`` for each.

    Each task passes on ``size`` hashes of a key at most, so a key may have any number
    of parts. Keys whose parts are all empty or NULL have an empty fingerprint; NULL
    is a key of its own.
    """
    hashes = parts.select(key, F.explode_outer("fingerprint").alias("hash")).distinct()
    smallest = hashes.withColumn("place", F.row_number().over(Window.partitionBy(key).orderBy(F.col("hash").asc_nulls_last())))
    return smallest.where(F.col("place") <= size).groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias("fingerprint"))


def shingle_count(a: Column, size: int = SIZE) -> Column:
    """About how many distinct shingles the text has; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + RANGE / 2) / RANGE
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def compared(a: Column, b: Column, size: int = SIZE) -> Column:
    """How alike two texts are, from 0 to 1: a struct of ``resemblance`` and ``containment``.

    The first is about the share of their distinct shingles that both hold, the second
    about the share of those of ``a`` that ``b`` holds too. Both are exact while the
    texts together have at most ``size`` shingles. Two texts without words are equal,
    and a text without words is in every other.
    """

    def shares(union: Column) -> Column:
        last = F.element_at(union, -1)
        both = F.size(F.filter(F.array_intersect(a, b), lambda x: x <= last)) / F.size(union)
        return F.struct(both.alias("resemblance"), F.least(F.lit(1.0), both * shingle_count(union, size) / shingle_count(a, size)).alias("containment"))

    def fixed(resemblance: float, containment: float) -> Column:
        return F.struct(F.lit(resemblance).alias("resemblance"), F.lit(containment).alias("containment"))

    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), fixed(1.0, 1.0))
        .when(F.size(a) == 0, fixed(0.0, 1.0))
        .when(F.size(b) == 0, fixed(0.0, 0.0))
        .otherwise(let(merged(a, b, size), shares))
    )


def as_text(a: Column) -> Column:
    """A fingerprint as text: its hashes, eight bytes each, in Base64."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")))


def fingerprint_texts(docs: DataFrame, size: int = SIZE, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with ``fingerprint``; all columns and rows stay.

    Equal texts have equal fingerprints. NULL counts as empty, and empty and blank
    texts have an empty fingerprint. A column of that name is replaced; an empty table
    gives an empty result.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), size, shingle))
