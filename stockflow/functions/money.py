"""Money as text: ``¥8999.00`` with two decimals, no grouping, minus after ¥."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CURRENCY = "¥"


def format_money(col: Column) -> Column:
    """Decimal to shop money text; NULL stays NULL.

    The value is cast to two decimals and written plainly: ``format_number``
    would add thousands separators.
    """
    return F.concat(F.lit(CURRENCY), col.cast(T.DecimalType(38, 2)).cast("string"))


def parse_money(col: Column, dtype: T.DecimalType = T.DecimalType(10, 2)) -> Column:
    """Shop money text back to an exact decimal; text that is not a number gives NULL."""
    return F.replace(col, F.lit(CURRENCY), F.lit("")).try_cast(dtype)
