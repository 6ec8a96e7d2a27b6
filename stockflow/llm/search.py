"""Ranked lexical search with Block-Max MaxScore.

Documents are indexed in segments. A segment lists, for each term, the documents that
hold it in compressed blocks, and keeps for each block the highest count and the
shortest document in it, which together bound every score inside the block.

A query adds up whole lists, the one with the highest bound first, until the lists
left over can't lift a new document into the results. From there on only documents
already found matter, and a block is decompressed only if its bound could still bring
one of them into the results. The best documents of all tasks are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.terms import LARGE_SLICE, in_terms, split_terms
from stockflow.llm.text import ascii_lower, whole
from stockflow.llm.words import Words, slices
from stockflow.session import StagedTables, ship_package

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK = 128
# Rows (query, term) that are searched for at once, and the terms up to which an index is limited to them.
QUERY_TERMS = 200_000
INDEX_TERMS = 1_000_000
SEGMENT = """
    doc_ids array<bigint>, lengths array<bigint>, terms array<string>, holders array<bigint>,
    firsts array<bigint>, ends array<bigint>, highest array<bigint>, shortest array<bigint>, data binary"""


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes, seven bits in each, and the number of bytes of each number."""
    sizes = np.ones(len(values), dtype=np.int64)
    for k in range(1, 9):
        sizes += values >= 1 << 7 * k
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for k in range(int(sizes.max(initial=0))):
        more = np.flatnonzero(sizes > k)
        out[ends[more] - sizes[more] + k] = (values[more] >> 7 * k & 127) | (sizes[more] > k + 1) * 128
    return out, sizes


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    """The opposite of :func:`pack_numbers`."""
    last = data < 128
    starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def index_segment(doc_ids: pa.Array, words: Words, terms: pa.Array | None) -> dict[str, object]:
    """The columns of one segment; with ``terms`` only those are listed."""
    n_docs, lengths, owner, codes = len(doc_ids), words.counts, words.owner, words.codes
    vocabulary = words.vocabulary
    if terms is not None:
        known = pc.index_in(vocabulary, value_set=terms).is_valid().to_numpy(zero_copy_only=False)
        renumbered = np.cumsum(known) - 1
        chosen = known[codes]
        owner, codes, vocabulary = owner[chosen], renumbered[codes[chosen]], vocabulary.filter(pa.array(known))
    pairs, counts = np.unique(codes * max(1, n_docs) + owner, return_counts=True)
    term, doc = np.divmod(pairs, max(1, n_docs))
    holders = np.bincount(term, minlength=len(vocabulary))
    within = np.arange(len(pairs)) - np.repeat(np.cumsum(holders) - holders, holders)
    begins = np.flatnonzero(within % BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[begins] = 0
    data, sizes = pack_numbers(np.stack([gaps, counts], axis=1).reshape(-1))
    ends = np.cumsum(sizes)[1::2][np.append(begins[1:], len(pairs)) - 1] if len(pairs) else begins
    return {
        "doc_ids": doc_ids, "lengths": lengths, "terms": vocabulary.cast(pa.string()), "holders": holders, "firsts": doc[begins], "ends": ends,
        "highest": np.maximum.reduceat(counts, begins) if len(pairs) else begins,
        "shortest": np.minimum.reduceat(lengths[doc], begins) if len(pairs) else begins,
        "data": data.tobytes(),
    }


def _one_row(values: pa.Array | np.ndarray | bytes) -> pa.Array:
    """A column with one row: bytes, or a list of values."""
    if isinstance(values, bytes):
        return pa.array([values], pa.binary())
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def index_documents(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """One row per segment of ``docs`` (``doc_id``, ``text``), with the columns of ``SEGMENT``.

    ``terms`` (one column) limits the lists to terms that will be searched for;
    lengths always cover all terms. Documents without an id are left out. NULL and
    empty texts have no terms.
    """
    ship_package(docs.sparkSession)
    listed = None
    if terms is not None:
        found = terms.distinct().limit(INDEX_TERMS + 1).toArrow().column(0).combine_chunks()
        # Beyond that, lists of all terms cost less than sending the terms to every task.
        listed = docs.sparkSession.sparkContext.broadcast(found) if len(found) <= INDEX_TERMS else None

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = listed and listed.value.cast(pa.large_string())
        for batch in batches:
            for part in slices(batch, "text", LARGE_SLICE):
                columns = index_segment(part.column("doc_id"), split_terms(part.column("text"), in_terms), only)
                yield pa.record_batch([_one_row(x) for x in columns.values()], list(columns))

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(build, SEGMENT)


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and ``times`` for every query in ``(item_id, text)``."""
    found = F.regexp_extract_all(ascii_lower(whole(F.col("text"))), F.lit(TERM), F.lit(0))
    rows = queries.where("item_id is not null").select("item_id", "text").distinct().select("item_id", F.explode(found).alias("term"))
    return rows.groupBy("item_id", "term").agg(F.count("*").alias("times"))


@dataclass
class Searches:
    """Queries that are answered together: query ``i`` has the terms ``starts[i]`` to ``starts[i + 1]``."""

    item_ids: list[int]
    starts: np.ndarray
    terms: pa.Array
    weights: np.ndarray
    documents: int
    length: int

    def impact(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term of weight one adds to a score; higher for more occurrences in shorter documents."""
        size = 25 + 75 * lengths * self.documents // max(1, self.length)
        return 1_000_000_000 * counts // (1000 * counts + 8 * size)


class Segment:
    """Lists of one segment, ready for searches."""

    def __init__(self, row: dict[str, pa.Scalar], searches: Searches):
        numbers = {x: row[x].values.to_numpy(zero_copy_only=False) for x in row if x not in ("terms", "data")}
        self.doc_ids, self.lengths, self.firsts = numbers["doc_ids"], numbers["lengths"], numbers["firsts"]
        self.data, self.searches = np.frombuffer(row["data"].as_py(), dtype=np.uint8), searches
        self.bytes = np.concatenate([[0], numbers["ends"]])
        # Blocks of list t are blocks[t] to blocks[t + 1].
        self.blocks = np.concatenate([[0], np.cumsum(-(-numbers["holders"] // BLOCK))])
        self.bounds = searches.impact(numbers["highest"], numbers["shortest"])
        self.most = np.maximum.reduceat(self.bounds, self.blocks[:-1]) if len(self.bounds) else self.bounds
        self.lists = pc.fill_null(pc.index_in(searches.terms, value_set=row["terms"].values.cast(pa.large_string())), -1).to_numpy(zero_copy_only=False)
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def open(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in some blocks of one list, and the impact of the term on each."""
        if blocks[-1] - blocks[0] == len(blocks) - 1:
            data = self.data[self.bytes[blocks[0]] : self.bytes[blocks[-1] + 1]]
        else:
            data = np.concatenate([self.data[self.bytes[b] : self.bytes[b + 1]] for b in blocks])
        gaps, counts = unpack_numbers(data).reshape(-1, 2).T
        # All blocks but the last one of a list are full.
        starts = np.arange(len(blocks)) * BLOCK
        docs = np.cumsum(gaps)
        docs += np.repeat(self.firsts[blocks] - docs[starts], np.diff(np.append(starts, len(docs))))
        return docs, self.searches.impact(counts, self.lengths[docs])

    def whole_list(self, found: int) -> tuple[np.ndarray, np.ndarray]:
        """All of a list; kept, since common terms are asked for again and again."""
        if found not in self.opened:
            self.opened[found] = self.open(np.arange(self.blocks[found], self.blocks[found + 1]))
        return self.opened[found]

    def search(self, query: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best, with scores of at least ``least``."""
        own = slice(self.searches.starts[query], self.searches.starts[query + 1])
        held = self.lists[own] >= 0
        lists, weights = self.lists[own][held], self.searches.weights[own][held]
        order = np.argsort(weights * self.most[lists], kind="stable")
        lists, weights = lists[order], weights[order]
        left = np.cumsum(weights * self.most[lists])
        scores, at = np.zeros(len(self.doc_ids), dtype=np.int64), len(lists) - 1
        # Essential lists: while those left could lift a document on their own.
        while at >= 0 and left[at] >= least:
            docs, impact = self.whole_list(lists[at])
            scores[docs] += weights[at] * impact
            if len(docs) >= k and at:
                least = max(least, int(np.partition(scores, -k)[-k]))
            at -= 1
        docs = np.flatnonzero(scores)
        scores = scores[docs]
        for t in range(at, -1, -1):
            stays = scores + left[t] >= least
            docs, scores = docs[stays], scores[stays]
            first, last = self.blocks[lists[t]], self.blocks[lists[t] + 1]
            block = np.maximum(first, first + np.searchsorted(self.firsts[first:last], docs, side="right") - 1)
            stays = scores + weights[t] * self.bounds[block] + (left[t - 1] if t else 0) >= least
            docs, scores, block = docs[stays], scores[stays], block[stays]
            if not len(docs):
                break
            listed, impact = self.open(np.unique(block))
            place = np.minimum(np.searchsorted(listed, docs), len(listed) - 1)
            scores += np.where(listed[place] == docs, weights[t] * impact[place], 0)
            if len(docs) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        stays = scores >= max(1, least)
        return self.doc_ids[docs[stays]], scores[stays]


def best_first(doc_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by id."""
    return np.lexsort([doc_ids, -scores])[:k]


def _search_segments(index: DataFrame, searches: Searches, k: int) -> DataFrame:
    """The ``k`` best documents of every task for each query."""
    shared = index.sparkSession.sparkContext.broadcast(searches)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        heaps = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked.item_ids]
        for batch in batches:
            for row in range(batch.num_rows):
                segment = Segment({x: batch.column(x)[row] for x in batch.schema.names}, asked)
                for q, (ids, scores) in enumerate(heaps):
                    found = segment.search(q, k, int(scores[-1]) if len(scores) == k else 1)
                    ids, scores = np.concatenate([ids, found[0]]), np.concatenate([scores, found[1]])
                    best = best_first(ids, scores, k)
                    heaps[q] = ids[best], scores[best]
        items = np.repeat(np.array(asked.item_ids, dtype=np.int64), [len(x) for x, _ in heaps])
        columns = [items, *(np.concatenate([items[:0], *(x[k] for x in heaps)]) for k in range(2))]
        yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def _keep_best(rows: DataFrame, keys: list, k: int) -> DataFrame:
    order = Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that fit each query best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``; ``queries`` has ``item_id`` and ``text``. Terms
    are runs of ASCII letters and digits and of all characters beyond ASCII, with A to
    Z in lower case. A score sums over the query's terms, repeats included, the rarity
    of the term times its saturated count in the document, in whole numbers; only
    documents with a score above 0 are returned, equal scores by id. Queries that share
    an id are one query with the terms of all of them, but repeated rows count once.
    Queries without an id or without terms get no rows, and neither do documents
    without an id. Documents that repeat an id are ranked one by one.
    """
    spark = docs.sparkSession
    staged = StagedTables(spark, "search")
    asked = staged.write(query_terms(queries))
    index = staged.write(index_documents(docs, asked.select("term")))
    sizes = index.select(
        F.size(F.filter("lengths", lambda n: n > 0)).cast("bigint").alias("documents"),
        F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("length"),
    ).agg(F.sum("documents"), F.sum("length")).first()
    documents, length = (int(x or 0) for x in sizes)
    holders = index.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy(F.col("terms").alias("term")).agg(F.sum("holders").alias("holders"))
    # Queries are dealt to as many passes as it takes to keep each one's terms below a fixed number.
    asked = asked.join(holders, "term")
    passes = max(1, -(-asked.count() // QUERY_TERMS))
    found = None
    for one in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == one).orderBy("item_id", "term").toArrow().combine_chunks()
        items = rows["item_id"].to_numpy()
        starts = np.flatnonzero(np.diff(items, prepend=items[0] - 1)) if len(items) else np.zeros(0, np.int64)
        rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in rows["holders"].to_pylist()]
        terms = pa.array(rows["term"].to_pylist(), pa.large_string())
        weights = np.array(rarity, dtype=np.int64) * rows["times"].to_numpy()
        searches = Searches(items[starts].tolist(), np.append(starts, len(items)), terms, weights, documents, length)
        best = _search_segments(index, searches, k)
        found = best if found is None else found.union(best)
    # Tasks meet in salted groups first, so that no query gathers the results of all tasks at once.
    found = _keep_best(found, [F.pmod(F.xxhash64("doc_id"), F.lit(32))], k).drop("rank")
    return _keep_best(found, [], k).select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
