import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from stockflow.functions.order import chunk_of, store_in_order
from stockflow.functions.scan import busy_day_chunk, day_chunk, prefix_scan, running_balances
from stockflow.operators.ledger import post_movements


def _serial_balances(rows, opening):
    out = {}
    for key in sorted({r[0] for r in rows}):
        bal = opening.get(key, 0)
        for r in sorted([r for r in rows if r[0] == key], key=lambda r: (r[1], r[2])):
            before = bal
            bal = r[4] if r[4] is not None else bal + r[3]
            out[r[2]] = (before, bal)
    return out


def test_running_balances_small_case(spark):
    t0 = datetime(2024, 1, 1)
    rows = [(1, t0, 1, -3, None), (1, t0 + timedelta(days=1), 2, None, 20), (1, t0 + timedelta(days=2), 3, 5, None)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, seq long, delta long, set_to long")
    out = running_balances(df.withColumn("open", F.lit(10)), ["k"], ["ts", "seq"], day_chunk("ts"),
                           F.col("delta"), F.col("set_to"), F.col("open"))
    got = {r.seq: (r.before_quantity, r.after_quantity) for r in out.collect()}
    assert got == {1: (10, 7), 2: (7, 20), 3: (20, 25)}


def test_running_balances_match_serial_across_many_chunks(spark):
    rnd = random.Random(7)
    t0 = datetime(2024, 1, 1)
    rows = []
    for seq in range(1, 1500):
        key = rnd.choice([1, 1, 1, 2, 3])  # key 1 is hot
        ts = t0 + timedelta(hours=rnd.randint(0, 24 * 40))
        if rnd.random() < 0.08:
            rows.append((key, ts, seq, None, rnd.randint(0, 50)))
        else:
            rows.append((key, ts, seq, rnd.randint(-5, 5), None))
    opening = {1: 100, 2: 0, 3: -4}
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, seq long, delta long, set_to long")
    op = spark.createDataFrame(list(opening.items()), "k long, open long")
    out = running_balances(df.join(op, "k"), ["k"], ["ts", "seq"], day_chunk("ts"),
                           F.col("delta"), F.col("set_to"), F.col("open"))
    got = {r.seq: (r.before_quantity, r.after_quantity) for r in out.collect()}
    assert got == _serial_balances(rows, opening)


def test_prefix_scan_inclusive_and_exclusive(spark):
    t0 = datetime(2024, 1, 1)
    rows = [(1, t0 + timedelta(hours=6 * i), i, i % 3, "x" if i % 4 == 0 else None) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, seq long, v long, s string")
    inc = prefix_scan(df, ["k"], ["ts", "seq"], day_chunk("ts"), sums={"run": F.col("v")},
                      lasts={"last": F.when(F.col("s").isNotNull(), F.col("seq").cast("string"))})
    exc = prefix_scan(df, ["k"], ["ts", "seq"], day_chunk("ts"), sums={"run": F.col("v")},
                      lasts={"last": F.when(F.col("s").isNotNull(), F.col("seq").cast("string"))}, inclusive=False)
    gi = {r.seq: (r.run, r.last) for r in inc.collect()}
    ge = {r.seq: (r.run, r.last) for r in exc.collect()}
    run, last = 0, None
    for _, _, seq, v, s in rows:
        assert ge[seq] == (run, last)
        run += v
        last = str(seq) if s else last
        assert gi[seq] == (run, last)


def test_busy_day_is_cut_into_chunks_of_bounded_size(spark):
    rnd = random.Random(11)
    # Made-up movements: one product, half of them on one day at the same time, half without a time.
    rows = [("stock_take" if rnd.random() < 0.05 else "receipt" if rnd.random() < 0.5 else "sale", seq, 1, datetime(2024, 1, 1) if seq % 2 else None)
            for seq in range(1, 1001)]
    amounts = {seq: rnd.randint(1, 9) for _, seq, _, _ in rows}
    typed = [(k, s, 0, p, None if k == "stock_take" else amounts[s] * (-1 if k == "sale" else 1), amounts[s] if k == "stock_take" else None, at)
             for k, s, p, at in rows]
    moves = spark.createDataFrame(typed, "kind string, event_id long, line_id long, product_id long, delta long, set_to long, created_at timestamp_ntz")
    stock = spark.createDataFrame([(1, 50)], "product_id long, quantity long")
    posted, rejected = post_movements(moves, stock, chunk_bits=5)
    got = {r.event_id: (r.before_quantity, r.after_quantity) for r in posted.collect()}
    rank, left, expected = {"sale": 1, "receipt": 3, "stock_take": 5}, 50, {}
    for kind, seq, _, _, delta, set_to, at in sorted(typed, key=lambda r: (r[6] or datetime.min, rank[r[0]], r[1])):
        before, left = left, left + delta if set_to is None else set_to
        expected[seq] = before, left
    assert got == expected and rejected.isEmpty()
    placed = store_in_order(moves, ["created_at", "event_id"], "place")
    sizes = placed.groupBy(chunk_of("place", 5).alias("chunk")).count().collect()
    assert max(r["count"] for r in sizes) <= 32 and len(sizes) >= 1000 / 32
    assert [r.event_id for r in placed.orderBy("place").collect()] == [r.event_id for r in moves.orderBy("created_at", "event_id").collect()]


def test_only_busy_keys_are_summed_up_by_chunk(spark):
    t0 = datetime(2024, 1, 1)
    rows = [(k, t0 + timedelta(hours=7 * i), i, i % 5, k == 1) for k in (1, 2) for i in range(40)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, seq long, v long, busy boolean")
    last = {"last": F.when(F.col("v") == 0, F.col("seq"))}
    out = prefix_scan(df, ["k"], ["ts", "seq"], busy_day_chunk("ts", "busy"), {"run": F.col("v")}, last, inclusive=False, busy="busy")
    plain = prefix_scan(df, ["k"], ["ts", "seq"], day_chunk("ts"), {"run": F.col("v")}, last, inclusive=False)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, plain.select(out.columns).collect()))
