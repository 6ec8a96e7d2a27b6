"""Spelling variants among the words of a corpus, by permuterm rotations.

A word with an end mark behind it is turned round so that each of its characters
comes last once. Words that differ in that one character then share all that stands
before it, and a word that lacks it is just that beginning. Sorting the rotations by
their beginnings therefore brings all words within one edit together, in groups no
larger than the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.terms import in_letters, split_terms
from stockflow.llm.words import slices
from stockflow.session import StagedTables, ship_package

END = "$"


def count_words(docs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts.

    Words are runs of Latin letters (A to Z and U+00C0 to U+00FF) with A to Z in
    lower case. Shorter and rarer ones are left out. NULL and empty texts have none.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_terms(part.column("text"), in_letters)
                long = pc.greater_equal(pc.utf8_length(words.vocabulary), min_chars)
                found = pa.array(np.bincount(words.codes, minlength=len(words.vocabulary)))
                columns = [words.vocabulary.filter(long).cast(pa.string()), found.filter(long)]
                yield pa.record_batch(columns, ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """Rotations of each word, cut before their last character.

    ``rest`` is the beginning and ``letter`` the character cut off. For words that
    lack a character, ``rest`` is a whole rotation and ``letter`` is empty. ``closes``
    says that the next character differs, so of equal neighbours only the last one
    counts as the one that a shorter word lacks.
    """
    at, size = F.col("at"), F.length("word")
    before, letter = F.substring("word", F.lit(1), at), F.substring("word", at + 1, F.lit(1))
    after = F.substring("word", at + 2, size)
    whole = F.struct(F.concat(letter, after, F.lit(END), before).alias("rest"), F.lit("").alias("letter"), F.lit(True).alias("closes"))
    cut = F.struct(F.concat(after, F.lit(END), before).alias("rest"), letter.alias("letter"), (letter != F.substring("word", at + 2, F.lit(1))).alias("closes"))
    rows = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    return rows.select("n", F.inline(F.when(at < size, F.array(whole, cut)).otherwise(F.array(whole))))


def _spell(rest: Column, letter: Column) -> Column:
    return F.concat(F.substring_index(rest, END, -1), letter, F.substring_index(rest, END, 1))


def near_words(words: DataFrame) -> DataFrame:
    """For each word of ``(word, n)`` with others one edit away: their number and the commonest.

    Returns ``word``, ``n_near``, ``near`` (ties go to the first in code-point order)
    and its ``near_n``. An edit inserts, deletes or replaces one character. Words must
    be distinct and free of the end mark. Each pair meets in one group only, and a group
    gives one row for each of its words.
    """
    groups = rotations(words).groupBy("rest").agg(F.collect_list(F.struct("letter", "closes", "n")).alias("members"))
    each = groups.where(F.size("members") > 1).select("rest", "members", F.explode("members").alias("own"))
    own = F.col("own")

    def one_edit_away(x: Column) -> Column:
        return (x["letter"] != own["letter"]) & ((x["letter"] != "") | own["closes"]) & ((own["letter"] != "") | x["closes"])

    found = each.select("rest", "own", F.filter("members", one_edit_away).alias("near")).where(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda x: F.struct((-x["n"]).alias("less"), _spell(F.col("rest"), x["letter"]).alias("near"))))
    rows = found.select(_spell(F.col("rest"), own["letter"]).alias("word"), F.size("near").alias("n"), best.alias("best"))
    return rows.groupBy("word").agg(F.sum("n").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")
    )


def follow_forms(forms: DataFrame, staged: StagedTables) -> DataFrame:
    """``word`` and ``root``, where the chain of ``(word, form)`` from it ends.

    Each round doubles the steps taken, so the rounds grow with the logarithm of the
    longest chain.
    """
    roots = staged.write(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("at"), F.col("root").alias("further"))
        joined = roots.join(further, roots["root"] == further["at"], "left")
        roots = staged.write(joined.select("word", F.coalesce("further", "root").alias("root"), F.col("at").isNotNull().alias("moved")))
    return roots.select("word", "root")


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual form of each word of ``(word, n)``, and the root that forms lead to.

    A word's ``form`` is the commonest word one edit away if that is at least ``ratio``
    times as common, else NULL. Returns ``word``, ``n``, ``n_near``, ``form``,
    ``form_n`` and ``root``, the word itself where it has no form. An empty table
    gives an empty result.
    """
    staged = StagedTables(words.sparkSession, "spelling")
    words = staged.write(words.select("word", "n"))
    usual = F.col("near_n") >= ratio * F.col("n")
    rows = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n"),
    )
    rows = staged.write(rows)
    roots = follow_forms(rows.where("form is not null"), staged)
    return rows.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
