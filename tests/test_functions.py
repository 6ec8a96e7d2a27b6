from decimal import Decimal

from pyspark.sql import functions as F

from stockflow.functions.money import format_money, parse_money
from stockflow.functions.text import WHITE_SPACE, clean_text, search_condition, strip_white_space
from stockflow.operators.search import order_id_from_term


def test_clean_text_strips_unicode_white_space(spark):
    rows = [("　 a b\t",), ("\xa0x ",), (None,), ("\t 　",), ("inner  kept",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(clean_text(F.col("s"))).collect()]
    assert got == ["a b", "x", None, "", "inner  kept"]


def test_clean_text_matches_python_twin_and_is_idempotent(spark):
    values = [WHITE_SPACE + "Ab c" + WHITE_SPACE, " x ", "y"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(clean_text(F.col("s")).alias("s"))
    twice = once.select(clean_text(F.col("s")).alias("s"))
    assert [r[0] for r in once.collect()] == [strip_white_space(v) for v in values]
    assert once.collect() == twice.collect()


def test_search_condition_wildcards_case_and_nulls(spark):
    rows = [(1, "Water 50%"), (2, "WATER"), (3, "a\\b"), (4, None), (5, "wxter"), (6, "Wäter")]
    df = spark.createDataFrame(rows, "id long, name string")

    def ids(term):
        return sorted(r.id for r in df.where(search_condition(term, ["name"])).collect())

    assert ids("  ") == [1, 2, 3, 4, 5, 6]
    assert ids("　water ") == [1, 2]
    assert ids("w_ter") == [1, 2, 5, 6]
    assert ids("w%r") == [1, 2, 5, 6]
    assert ids("\\") == [3]
    assert ids("50%") == [1]
    assert ids("wäter") == [6]


def test_order_id_from_term():
    assert order_id_from_term("007") == 7
    assert order_id_from_term(" 12 ") == 12
    assert order_id_from_term("0") is None
    assert order_id_from_term("1a") is None
    assert order_id_from_term("") is None
    assert order_id_from_term("99999999999999999999") is None


def test_money_text_round_trip(spark):
    rows = [(Decimal("8999.00"),), (Decimal("0.50"),), (Decimal("-3.00"),), (Decimal("1234567.89"),), (None,)]
    df = spark.createDataFrame(rows, "p decimal(10,2)")
    out = df.select(format_money(F.col("p")).alias("t")).withColumn("back", parse_money(F.col("t")))
    got = [(r.t, r.back) for r in out.collect()]
    assert got[0] == ("¥8999.00", Decimal("8999.00"))
    assert got[1] == ("¥0.50", Decimal("0.50"))
    assert got[2] == ("¥-3.00", Decimal("-3.00"))
    assert got[3] == ("¥1234567.89", Decimal("1234567.89"))
    assert got[4] == (None, None)
    bad = spark.createDataFrame([("¥abc",)], "t string").select(parse_money(F.col("t"))).collect()
    assert bad[0][0] is None
