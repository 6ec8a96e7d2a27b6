"""Text cleaning and the shop's search-term matching as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, the spaces U+2000 to U+200A, line separator, paragraph
# separator, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex property class for the same set; plain trim() keeps tabs and U+3000.
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def clean_text(col: Column | str, lower: bool = False) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL.

    Inner white space, case and accents are kept unless ``lower`` is set.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = F.regexp_replace(c, _EDGE_WHITE_SPACE, "")
    return F.lower(out) if lower else out


def strip_white_space(value: str | None) -> str | None:
    """Python twin of :func:`clean_text` for parameters such as search terms."""
    return None if value is None else value.strip(WHITE_SPACE)


def _like_pattern(term: str) -> str:
    """``%term%`` where % and _ stay wildcards and a backslash is literal."""
    return "%" + term.replace("\\", "\\\\") + "%"


def search_condition(term: str | None, columns: list[Column | str]) -> Column:
    """Row filter of the shop's searches.

    The term is trimmed of Unicode white space and lower-cased (by Spark, the
    same way as the columns). A blank term matches every row. Otherwise a row
    matches when the lower-cased value of any column contains the term, where
    ``%`` stands for any run of characters and ``_`` for one; every other
    character is literal. NULL columns never match.
    """
    stripped = strip_white_space(term) or ""
    if stripped == "":
        return F.lit(True)
    pattern = F.lower(F.lit(_like_pattern(stripped)))
    cond = None
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        m = F.coalesce(F.like(F.lower(col), pattern), F.lit(False))
        cond = m if cond is None else (cond | m)
    return cond


def is_blank(col: Column) -> Column:
    """NULL or empty after stripping Unicode white space."""
    return col.isNull() | (clean_text(col) == "")


def char_length(col: Column) -> Column:
    """Length in Unicode characters (code points)."""
    return F.char_length(col)


def fold_key(col: Column) -> Column:
    """Key for comparing values ignoring case and accents (root collation)."""
    return F.collate(col, "UNICODE_CI_AI")
