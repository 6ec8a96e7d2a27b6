"""Unique keys claimed one after another, decided in parallel.

Entries of a table hold a key each, such as a name or a barcode. A sequence of
requests gives entries new keys; a request is refused if another entry holds its key
at that moment. So earlier requests both take keys and free them.

Most keys are only ever wanted by one entry, and their requests are accepted at once.
The others are settled in rounds. An open request may or may not have happened, which
bounds how many other entries hold a key at any moment: none at most means accepted, one
at least means refused. The earliest open request always sees the exact number, so each
round decides at least one. Once no more than a fixed number of rows is left, one task
streams over them in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.scan import prefix_scan
from stockflow.operators.admission import ACCEPTED, REFUSED, UNDECIDED
from stockflow.session import StagedTables, ship_package

ROW = ["entry", "seq", "key", "state"]
# Neighbouring places of the sequence that are scanned together.
CHUNK = 10_000
# Rows left over that one task settles faster than another round would.
LAST_ROWS = 200_000


def settle_claims(held: DataFrame, requests: DataFrame, last_rows: int = LAST_ROWS) -> DataFrame:
    """``seq`` and ``accepted`` of every request.

    ``held`` has ``entry`` and ``key``, what each entry holds at first; several may hold the
    same key. ``requests`` has ``seq`` (distinct, from 0), ``entry`` and ``key``. Entries that hold
    nothing at first are new ones. A NULL key is never held, but an entry that takes it gives
    up the key it had.
    """
    staged = StagedTables(held.sparkSession, "claims")
    first = held.select("entry", F.lit(-1).cast("bigint").alias("seq"), "key", F.lit(ACCEPTED).alias("state"))
    rows = staged.write(first.unionByName(requests.select("entry", F.col("seq").cast("bigint").alias("seq"), "key", F.lit(UNDECIDED).alias("state"))))
    contested = rows.where("key is not null").groupBy("key").agg((F.min("entry") != F.max("entry")).alias("_wanted")).where("_wanted").select("key")
    involved = rows.join(contested, "key", "left_semi").select("entry").distinct()
    live = rows.join(involved, "entry", "left_semi")
    sure = live.join(contested.withColumn("_contested", F.lit(True)), "key", "left")
    live = staged.write(sure.select("entry", "seq", "key", F.when(F.col("_contested").isNull(), ACCEPTED).otherwise(F.col("state")).alias("state")))
    wanted = requests.select("seq").join(live.where(F.col("state") == UNDECIDED).select("seq"), "seq", "left_anti")
    settled = wanted.select("seq", F.lit(True).alias("accepted"))
    while (left := live.where(F.col("state") == UNDECIDED).count()):
        open_requests = live.where(F.col("state") == UNDECIDED).select("seq")
        if left <= last_rows and live.count() <= 4 * last_rows:
            decided = _settle_one_by_one(live)
            settled = settled.unionByName(decided.join(open_requests, "seq", "left_semi"))
            break
        known = staged.write(_next_round(live))
        done = known.where(F.col("state") != UNDECIDED).join(open_requests, "seq", "left_semi")
        settled = settled.unionByName(done.select("seq", (F.col("state") == ACCEPTED).alias("accepted")))
        live = known.where(F.col("state") != REFUSED)
    settled = staged.write(settled)
    staged.drop_all_but(1)
    return settled


def _next_round(live: DataFrame) -> DataFrame:
    """All rows, the undecided ones with their new state."""
    later = Window.partitionBy("entry").orderBy("seq")
    accepted = F.col("state") == ACCEPTED
    # A key is surely held up to the entry's next request, and possibly up to its next accepted one.
    rows = live.withColumns({
        "_next": F.lead("seq").over(later),
        "_sure": F.min(F.when(accepted, F.col("seq"))).over(later.rowsBetween(1, Window.unboundedFollowing)),
    })

    def event(seq: Column, possible: int | Column, sure: int | Column, ends: bool) -> Column:
        values = {"seq": seq, "possible": F.lit(possible), "sure": F.lit(sure), "ends": F.lit(ends)}
        return F.struct(*[x.alias(name) for name, x in values.items()])

    held = accepted.cast("int")
    events = F.array(event(F.col("seq"), 1, held, False), event(F.col("_sure"), -1, 0, True), event(F.col("_next"), 0, -held, True))
    events = rows.where("key is not null").select("entry", "key", "state", F.inline(events)).where("seq is not null")
    # A request sees what started or ended before it; its own entry's part is subtracted.
    chunk = F.floor(F.col("seq") / CHUNK)
    order = ["seq", "ends"]
    counts = prefix_scan(events, ["key"], order, chunk, sums={"_possible": F.col("possible"), "_held": F.col("sure")}, inclusive=False)
    counts = prefix_scan(counts, ["key", "entry"], order, chunk, sums={"_own_possible": F.col("possible"), "_own_held": F.col("sure")}, inclusive=False)
    asked = counts.where(~F.col("ends") & (F.col("state") == UNDECIDED))
    state = F.when(F.col("_held") > F.col("_own_held"), REFUSED).when(F.col("_possible") == F.col("_own_possible"), ACCEPTED).otherwise(UNDECIDED)
    return live.join(asked.select("seq", state.alias("_new")), "seq", "left").select("entry", "seq", "key", F.coalesce("_new", "state").alias("state"))


def _settle_one_by_one(live: DataFrame) -> DataFrame:
    """Verdicts of the undecided requests among a limited number of rows, in order."""
    ship_package(live.sparkSession)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, holders = {}, Counter()
        for batch in batches:
            seqs, verdicts = [], []
            for entry, seq, key, state in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                others = holders[key] - (held.get(entry) == key)
                accepted = state == ACCEPTED or key is None or not others
                if accepted:
                    holders[held.get(entry)] -= 1
                    holders[key] += 1
                    held[entry] = key
                if state == UNDECIDED:
                    seqs.append(seq)
                    verdicts.append(accepted)
            yield pa.record_batch([pa.array(seqs, pa.int64()), pa.array(verdicts, pa.bool_())], ["seq", "accepted"])

    return live.select(*ROW).coalesce(1).sortWithinPartitions("seq").mapInArrow(settle, "seq bigint, accepted boolean")
