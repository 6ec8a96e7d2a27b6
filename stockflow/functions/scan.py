"""Skew-safe running sums and running balances.

A window partitioned only by product puts every movement of a hot product
into one task. Here each key's rows are first cut into chunks, scanned inside
each ``(key, chunk)`` partition, and then stitched together with a small window
over per-chunk summaries: a two-level parallel prefix scan. The summary table
has one row per key and chunk, so it stays small whatever the skew.

``chunk`` must not decrease along the ordering of a key. The calendar day of the
first ordering column does that; :func:`stockflow.functions.order.chunk_of`
bounds the rows of a chunk as well, for histories with very busy days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_chunk(ts_col: str) -> Column:
    """Default chunk: the calendar day of a timestamp ordering column.

    A NULL timestamp sorts first (Spark's ascending order), so it goes to a
    sentinel day before any real one; the chunk is then never NULL and the
    equi-join on it stays exact.
    """
    return F.coalesce(F.to_date(F.col(ts_col)), F.lit("0001-01-01").cast("date"))


# A key with more rows than this is cut by day.
BUSY_ROWS = 1 << 18


def busy_day_chunk(ts_col: str, busy: str) -> Column:
    """The calendar day for keys marked in ``busy``, and one chunk for all rows of any other key.

    Most keys have few rows a day. Cut by day, their summaries would be as many as the rows.
    """
    return F.when(F.col(busy), day_chunk(ts_col)).otherwise(F.lit("0001-01-01").cast("date"))


def mark_busy(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with ``busy``: whether the row's key has more than ``BUSY_ROWS`` rows. Such keys are few, so they are broadcast."""
    busy = df.groupBy(*keys).agg((F.count("*") > BUSY_ROWS).alias("busy")).where("busy")
    return df.join(F.broadcast(busy), keys, "left").withColumn("busy", F.coalesce("busy", F.lit(False)))


def prefix_scan(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
                sums: dict[str, Column] | None = None,
                lasts: dict[str, Column] | None = None,
                inclusive: bool = True, busy: str | None = None) -> DataFrame:
    """Add running sums and running last-non-null values per key.

    ``sums`` maps an output name to a numeric column; the output is the sum
    over the key's rows up to (``inclusive``) or before the row, 0 when there
    is none. ``lasts`` maps an output name to a column; the output is its last
    non-NULL value up to or before the row in ``order``.

    ``busy`` names a column that marks the keys with more than one chunk. Then only
    their rows are summed up by chunk; without it, all are.
    """
    sums = sums or {}
    lasts = lasts or {}
    ck = "_sc_chunk"

    def with_values(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({f"_sv_{n}": c for n, c in sums.items()})
        return rows.withColumns({f"_lv_{n}": c for n, c in lasts.items()})

    # Dealt by chunk, whatever partitioning by key alone the input brings along.
    base = with_values(df.withColumn(ck, chunk).repartition(*keys, ck))

    upper = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*keys, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local = base.withColumns({f"_ls_{n}": F.sum(f"_sv_{n}").over(w_local) for n in sums})
    local = local.withColumns({f"_ll_{n}": F.last(f"_lv_{n}", ignorenulls=True).over(w_local) for n in lasts})

    # Per-chunk totals, summed up before they are dealt by key.
    order_struct = F.struct(*[F.col(c) for c in order])
    aggs = [F.sum(f"_sv_{n}").alias(f"_cs_{n}") for n in sums]
    aggs += [F.max_by(F.col(f"_lv_{n}"), F.when(F.col(f"_lv_{n}").isNotNull(), order_struct)).alias(f"_cl_{n}")
             for n in lasts]
    cut = local if busy is None else with_values(df.where(busy).withColumn(ck, chunk))
    summary = cut.groupBy(*keys, ck).agg(*aggs)
    w_chunks = Window.partitionBy(*keys).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, ck,
        *[F.sum(f"_cs_{n}").over(w_chunks).alias(f"_ps_{n}") for n in sums],
        *[F.last(f"_cl_{n}", ignorenulls=True).over(w_chunks).alias(f"_pl_{n}") for n in lasts],
    )
    out = local.join(summary, [*keys, ck], "left")
    out = out.withColumns({n: F.coalesce(F.col(f"_ps_{n}"), F.lit(0)) + F.coalesce(F.col(f"_ls_{n}"), F.lit(0))
                           for n in sums})
    out = out.withColumns({n: F.coalesce(F.col(f"_ll_{n}"), F.col(f"_pl_{n}")) for n in lasts})
    temp = [ck] + [f"_{p}_{n}" for n in sums for p in ("sv", "ls", "ps")] + \
        [f"_{p}_{n}" for n in lasts for p in ("lv", "ll", "pl")]
    return out.drop(*temp)


def running_balances(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
                     delta: Column, set_to: Column, opening: Column, cut: DataFrame | None = None) -> DataFrame:
    """Balances of a stream of signed changes and absolute resets.

    Each row is either a change (``delta``) or a reset (``set_to`` not NULL,
    delta ignored). Per key, rows are applied in ``order`` starting from
    ``opening`` (a per-row column carrying the key's opening balance). Adds
    ``before_quantity`` and ``after_quantity``.

    A reset overwrites the balance, so a plain running sum is wrong. With
    ``c`` the running sum of changes (resets count 0), a reset at row i sets
    the anchor ``set_to - c_i`` and every later balance is ``c + anchor``
    until the next reset; before the first reset the anchor is the opening
    balance. Both ``c`` and the last anchor are prefix scans, done chunk-wise
    as in :func:`prefix_scan` so that a hot key is spread over many tasks.

    ``cut`` holds the rows of ``df`` whose keys have more than one chunk, where those are
    few. Only they are summed up then, and both must be dealt by key and chunk already.
    """
    ck = "_rb_chunk"
    w_inc = Window.partitionBy(*keys, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_exc = Window.partitionBy(*keys, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    def within_chunks(rows: DataFrame) -> DataFrame:
        base = (rows.withColumn(ck, chunk)
                .withColumn("_rb_reset", set_to)
                .withColumn("_rb_d", F.when(set_to.isNull(), F.coalesce(delta, F.lit(0))).otherwise(F.lit(0)))
                .withColumn("_rb_open", opening))
        if cut is None:
            # Dealt by chunk, whatever partitioning by key alone the input brings along.
            base = base.repartition(*keys, ck)
        local = base.withColumn("_rb_lc", F.sum("_rb_d").over(w_inc))
        local = local.withColumn("_rb_anchor", F.col("_rb_reset") - F.col("_rb_lc"))
        local = local.withColumn("_rb_la", F.last("_rb_anchor", ignorenulls=True).over(w_inc))
        return local.withColumn("_rb_la_x", F.last("_rb_anchor", ignorenulls=True).over(w_exc))

    local = within_chunks(df)
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = (local if cut is None else within_chunks(cut)).groupBy(*keys, ck).agg(
        F.sum("_rb_d").alias("_rb_s"),
        F.max_by(F.col("_rb_anchor"), F.when(F.col("_rb_anchor").isNotNull(), order_struct)).alias("_rb_last"),
    )
    w_chunks = Window.partitionBy(*keys).orderBy(ck)
    prev = w_chunks.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary
               .withColumn("_rb_p", F.coalesce(F.sum("_rb_s").over(prev), F.lit(0)))
               # A chunk's last anchor is local to the chunk; make it global by
               # subtracting the changes of all earlier chunks.
               .withColumn("_rb_g", F.col("_rb_last") - F.col("_rb_p"))
               .withColumn("_rb_carry", F.last("_rb_g", ignorenulls=True).over(prev))
               .select(*keys, ck, "_rb_p", "_rb_carry"))
    out = local.join(summary, [*keys, ck], "left")
    lc, d, p = F.col("_rb_lc"), F.col("_rb_d"), F.coalesce("_rb_p", F.lit(0))
    start = F.coalesce(F.col("_rb_carry"), F.col("_rb_open"))
    out = out.withColumns({
        "after_quantity": F.when(F.col("_rb_la").isNotNull(), lc + F.col("_rb_la")).otherwise(p + lc + start),
        "before_quantity": F.when(F.col("_rb_la_x").isNotNull(), lc - d + F.col("_rb_la_x"))
                            .otherwise(p + lc - d + start),
    })
    return out.drop(ck, "_rb_reset", "_rb_d", "_rb_open", "_rb_lc", "_rb_anchor", "_rb_la", "_rb_la_x",
                    "_rb_p", "_rb_carry")
