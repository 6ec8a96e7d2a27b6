"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are joined with themselves by walking a binary trie in pairs of
nodes: each step down adds the bits in which two nodes differ, and a pair of
nodes is left as soon as it exceeds the allowed distance.

The trie is dealt to tasks by leading bits. Two fingerprints within ``k`` bits
agree in at least one of ``k + 1`` blocks of bits, so each fingerprint enters
``k + 1`` tries, rotated to begin with another block, and only nodes below an
equal block are walked. Where too many fingerprints share a block, the pairs of
nodes a few levels further down become tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connect
from stockflow.llm.text import without_ids
from stockflow.session import StagedTables, ship_package

BITS = 64
HASH_SEED = 42
# A block shared by more fingerprints than this is dealt out by node pairs
# SPLIT_LEVELS further down.
HOT_BLOCK = 50_000
SPLIT_LEVELS = 6
# Node pairs and words that are handled at once.
FRONTIER = 500_000
WORDS_AT_ONCE = 200_000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included.

    A bit is set if more than half of the shingle hashes have it. Fewer words
    than a shingle count as one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    n = max(1, len(words) - shingle + 1) if words else 0
    ones = np.zeros(BITS, dtype=np.int64)
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    for begin in range(0, n, WORDS_AT_ONCE):
        part = words[begin : begin + WORDS_AT_ONCE + shingle - 1]
        columns = [part[k:] for k in range(shingle)] if len(part) >= shingle else [[b" ".join(part)]]
        hashes = np.array([digest(b" ".join(x), seed) for x in zip(*columns, strict=False)], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a bigint) of every document."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.array([fingerprint(x.as_py() or b"", shingle) for x in texts], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def split_node(values: np.ndarray, low: np.ndarray, high: np.ndarray, level: int) -> np.ndarray:
    """Where the bit of ``level`` turns to one in each sorted run ``[low, high)``."""
    bit = np.uint64(BITS - 1 - level)
    first_one = ((values[low] >> bit) | np.uint64(1)) << bit
    # Runs share their leading bits, so the searched value stays inside its run.
    return np.clip(np.searchsorted(values, first_one), low, high)


def close_pairs(values: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk pairs of trie nodes and yield the positions of close values.

    ``values`` are sorted and distinct. ``nodes`` has a column for each pair: begin and end of
    both runs, the bits in which they differ, and the level that they share. All
    pairs given at once must be at one level. Pairs wait on a stack in limited
    portions, so memory doesn't grow with the number of pairs.
    """
    stack = [(nodes[:5], int(nodes[5, 0]))] if nodes.size else []
    while stack:
        pairs, level = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(pairs[:, :half], level), (pairs[:, half:], level)]
            continue
        a, b, c, d, differ = pairs
        single = (b - a == 1) & (d - c == 1)
        if single.any():
            left, right = a[single], c[single]
            near = (left != right) & (np.bitwise_count(values[left] ^ values[right]) <= max_bits)
            yield left[near], right[near]
            a, b, c, d, differ = pairs[:, ~single]
        if not a.size:
            continue
        ab, cd, same = split_node(values, a, b, level), split_node(values, c, d, level), a == c
        children = [
            np.stack([a, ab, c, cd, differ]),
            np.stack([ab, b, cd, d, differ]),
            np.stack([a, ab, cd, d, differ + 1]),
            np.stack([ab, b, c, cd, differ + 1])[:, ~same],
        ]
        children = np.concatenate(children, axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        stack.append((children[:, alive], level + 1))


def local_roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` positions the smallest position it is linked to, directly or not."""
    root = np.arange(n)
    for left, right in pairs:
        while left.size:
            low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
            open_ = low != high
            left, right, low, high = left[open_], right[open_], low[open_], high[open_]
            np.minimum.at(root, high, low)
            while not np.array_equal(up := root[root], root):
                root = up
    return root


def _rotated(block: int, starts: list[int]) -> Column:
    """The fingerprint with the bits from ``starts[block]`` on in front."""
    shift = starts[block]
    if not shift:
        return F.col("fingerprint")
    return F.shiftleft("fingerprint", shift).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - shift))


def close_links(prints: DataFrame, max_bits: int, hot_block: int = HOT_BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints within ``max_bits`` bits.

    Each task gives every fingerprint one link to the smallest it can reach
    there, so groups of near copies make as many links as they have members.
    """
    ship_package(prints.sparkSession)
    blocks = max_bits + 1
    starts = [BITS * k // blocks for k in range(blocks)]
    widths = [b - a for a, b in zip(starts, [*starts[1:], BITS], strict=True)]
    rotations = F.array(*[F.struct(F.lit(k).alias("block"), _rotated(k, starts).alias("turned"), F.lit(widths[k]).alias("width")) for k in range(blocks)])
    rows = prints.select("fingerprint").distinct().select(F.inline(rotations))
    rows = rows.withColumn("lead", F.expr("shiftrightunsigned(turned, 64 - width)"))
    crowds = rows.groupBy("block", "lead").agg(F.count("*").alias("members")).where("members > 1")
    rows = rows.join(crowds, ["block", "lead"])
    # A crowded block: the row goes to every pair of nodes that its own node can
    # still be close to. Elsewhere the block itself is the only pair.
    masks = [sum(1 << x for x in bits) for n in range(max_bits + 1) for bits in combinations(range(SPLIT_LEVELS), n)]
    own = F.expr(f"cast(shiftrightunsigned(shiftleft(turned, width), {BITS - SPLIT_LEVELS}) as int)")
    other = F.explode(F.when(F.col("members") > hot_block, F.array(*map(F.lit, masks))).otherwise(F.array(F.lit(-1))))
    rows = rows.withColumn("own", own).withColumn("mask", other).withColumn("met", F.expr("own ^ mask"))
    rows = rows.select(
        "block", "lead", "turned", "width",
        F.expr("if(mask < 0, -1, least(own, met))").alias("low"),
        F.expr("if(mask < 0, -1, greatest(own, met))").alias("high"),
    )
    key = ["block", "lead", "low", "high"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, key):
            yield _links_of(table, key, starts, max_bits)

    return rows.repartition(*key).sortWithinPartitions(*key, "turned").mapInArrow(links, "a bigint, b bigint").distinct()


def _group_starts(table: pa.RecordBatch, key: list[str]) -> np.ndarray:
    columns = [table.column(k).to_numpy() for k in key]
    change = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(change) + 1]) if table.num_rows else np.zeros(0, dtype=np.int64)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no group of ``key`` is cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(_group_starts(batch, key)[-1])
        same = waiting and all(waiting[-1].column(k)[0] == batch.column(k)[0] for k in key)
        if waiting and (not same or last):
            head = batch.slice(0, int(_group_starts(batch, key)[1])) if same else batch.slice(0, 0)
            yield pa.concat_batches([*waiting, head])
            batch, waiting = batch.slice(head.num_rows), []
            last -= head.num_rows
        if last > 0:
            yield batch.slice(0, last)
            batch = batch.slice(last)
        waiting.append(batch)
    if waiting:
        yield pa.concat_batches(waiting)


def _links_of(table: pa.RecordBatch, key: list[str], starts: list[int], max_bits: int) -> pa.RecordBatch:
    """Links within each group of sorted rows."""
    begins = _group_starts(table, key)
    ends = np.append(begins[1:], table.num_rows)
    block, width, low, high = (table.column(k).to_numpy()[begins] for k in ("block", "width", "low", "high"))
    turned = table.column("turned").to_numpy().view(np.uint64)
    # Sorting by group and value needs one ascending array per walk, so groups
    # with equal leading bits in different blocks are walked apart.
    out_a, out_b = [], []
    for k in np.unique(block):
        for split in (False, True):
            chosen = np.flatnonzero((block == k) & ((low >= 0) == split))
            for part in [chosen] if not split else chosen.reshape(-1, 1):
                if not part.size:
                    continue
                rows = np.concatenate([np.arange(begins[g], ends[g]) for g in part])
                values = turned[rows]
                order = np.argsort(values, kind="stable")
                values = values[order]
                if split:
                    nodes = _node_pair(values, int(width[part[0]]), int(low[part[0]]), int(high[part[0]]))
                else:
                    lead = values >> np.uint64(BITS - int(width[part[0]]))
                    a = np.concatenate([[0], np.flatnonzero(lead[1:] != lead[:-1]) + 1])
                    b = np.append(a[1:], values.size)
                    zero = np.zeros_like(a)
                    nodes = np.stack([a, b, a, b, zero, zero + int(width[part[0]])])
                root = local_roots(values.size, close_pairs(values, nodes, max_bits))
                linked = root != np.arange(values.size)
                shift = np.uint64(starts[int(k)])
                back = values if not shift else (values >> shift) | (values << (np.uint64(BITS) - shift))
                out_a.append(back[linked])
                out_b.append(back[root[linked]])
    a, b = (np.concatenate([*x, np.zeros(0, np.uint64)]).view(np.int64) for x in (out_a, out_b))
    return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])


def _node_pair(values: np.ndarray, width: int, low: int, high: int) -> np.ndarray:
    """The pair of nodes ``low`` and ``high`` that a crowded block was split into."""
    node = (values << np.uint64(width)) >> np.uint64(BITS - SPLIT_LEVELS)
    a, b = np.searchsorted(node, [low, low + 1])
    c, d = np.searchsorted(node, [high, high + 1])
    if a == b or c == d:
        return np.zeros((6, 0), dtype=np.int64)
    return np.array([[a], [b], [c], [d], [(low ^ high).bit_count()], [width + SPLIT_LEVELS]])


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document with its fingerprint and its group of near copies.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; a group holds all documents that links reach. Returns ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` of the group. Texts without words have fingerprint zero and are
    linked like any other; NULL counts as such a text. Equal rows fall into one
    group. Rows without an id get a group but never name it. Other columns are
    ignored, and an empty table gives an empty result.
    """
    staged = StagedTables(docs.sparkSession, "simhash")
    prints = staged.write(fingerprints(docs, shingle))
    members = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connect(staged.write(close_links(members, max_bits)))
    linked = members.join(groups, members["fingerprint"] == groups["node"], "left")
    linked = linked.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged.write(linked.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents that name their group of near copies, with all columns.

    Rows without an id name no group; they stay. Where several rows share an id, all of
    them stay as soon as one has to, so no text is lost. An empty table gives an empty result.
    """
    stays = F.col("doc_id").isNull() | F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    marks = near_duplicates(docs, shingle, max_bits).groupBy("doc_id").agg(F.bool_or(stays).alias("stays"))
    return without_ids(docs, marks.where("not stays"))
