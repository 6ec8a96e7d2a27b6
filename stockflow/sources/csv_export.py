"""CSV export of stock reports.

Spark's CSV defaults differ from the usual spreadsheet dialect, so every
option that matters is set: a field is quoted only when it holds a comma, a
quote or a line break, quotes inside are doubled, NULL is an empty field and
white space is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.labels import REPORT_HEADER


def report_frame(report: DataFrame) -> DataFrame:
    """Report rows as the six text columns of the CSV, under the Chinese header."""
    return report.select(
        F.col("product_id").cast("string"),
        F.col("product_name"),
        F.col("price").cast("decimal(38,2)").cast("string"),
        F.col("category"),
        F.col("current_stock").cast("string"),
        F.col("stock_status"),
    ).toDF(*REPORT_HEADER)


def export_inventory_csv(report: DataFrame, path: str, line_sep: str = "\n",
                         single_file: bool = False) -> bool:
    """Write ``report`` as UTF-8 CSV below ``path``; False (and no write) when empty.

    The emptiness test is a one-row probe. The rows are range-partitioned by
    product id and each part file carries the header, so large exports write in
    parallel. ``single_file`` sorts them into one part file instead, which suits
    short reports meant for people.
    """
    if report.isEmpty():
        return False
    frame = report_frame(report.orderBy("product_id"))
    if single_file:
        frame = frame.coalesce(1)
    (frame.write.mode("errorifexists")
     .option("header", True)
     .option("encoding", "UTF-8")
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", line_sep)
     .csv(path))
    return True
