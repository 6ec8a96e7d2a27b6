"""Checks of stored rows against the rules that each table declares for its columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import clean_text, is_blank
from stockflow.sources.tables import TableSpec


def column_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Column, rule and whether a row breaks it, for every declared rule."""
    checks = [(c, "required", is_blank(F.col(c).cast("string"))) for c in spec.filled]
    checks += [(c, "length", F.char_length(clean_text(c)) > most) for c, most in spec.max_chars.items()]
    checks += [(c, "enum", ~F.col(c).isin(*allowed)) for c, allowed in spec.enums.items()]
    return checks + [(c, "range", F.col(c) < least) for c, least in spec.lowest.items()]


def first_breach(spec: TableSpec, rules: tuple[str, ...]) -> Column:
    """The first of ``rules`` that a row breaks in any column, else NULL."""
    found = [F.when(broken, F.lit(rule)) for wanted in rules for _, rule, broken in column_checks(spec) if rule == wanted]
    return F.coalesce(*found, F.lit(None).cast("string"))


def table_breaches(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``table_name``, ``column_name``, ``rule`` and ``row_key`` of every breach, in one pass over the table.

    Text is looked at without white space at its ends. NULL breaks only the rule
    ``required``. Rows that repeat a key report each breach once.
    """
    found = F.array(*[F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"))) for c, rule, broken in column_checks(spec)])
    rows = df.select(F.col(spec.columns[0]).alias("row_key"), F.inline(F.array_compact(found)))
    return rows.distinct().select(F.lit(spec.name).alias("table_name"), "column_name", "rule", "row_key")
