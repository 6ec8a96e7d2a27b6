"""Deduplication against brute force on small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from stockflow.llm import components, exact_dedup, line_dedup, simhash

ODD = [None, "", " \n\t", "a b", "ab", "a  b ", "A b", "x" * 5000, "é b", "éb"]


def test_exact_copies(documents):
    texts = ODD + ["hot text"] * 50
    docs = documents(texts)
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), k + 1))
    expected = {
        k: (min(g)[1], len(g), k == min(g)[1], hashlib.sha256(key.encode()).hexdigest()) for key, g in groups.items() for _, k in g
    }
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.mark_copies(docs).collect()} == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in expected.items() if v[2]}
    assert exact_dedup.mark_copies(docs.limit(0)).isEmpty()


def test_repeated_lines(documents):
    long = "This line has more than forty characters in it"
    texts = [f"start {k}\n  {long.upper() if k % 2 else long}\t\n{long}\nend" for k in range(6)]
    texts += ["\n".join([long] * 70 + ["tail"]), "short\nshort", None, "", long, "x" * 60]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(texts)).collect()}
    assert [rows[k].kept_text for k in (1, 6)] == ["start 0\nend", "start 5\nend"]
    assert (rows[7].n_lines, rows[7].n_dropped, rows[7].kept_text) == (71, 70, "tail")
    assert (rows[9].n_lines, rows[9].kept_text, rows[10].n_lines) == (1, "", 1)
    # The last document with the line keeps it.
    assert rows[11].kept_text == long and rows[12].n_dropped == 0


def test_line_dedup_equals_comparing_all_lines(documents):
    random.seed(4)
    passages = [" ".join(random.choices(["Alpha", "beta", "GAMMA", "é"], k=random.randint(6, 14))) for _ in range(15)]
    texts = ["\n".join(random.choices([*passages, "short", "", f"\t{passages[0].lower()} "], k=random.randint(1, 150))) for _ in range(40)]
    texts += [None, "", passages[0], " \n "]
    docs = documents(texts).withColumn("position", F.lit("clash"))
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for k, text in enumerate(texts, 1):
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    for row in line_dedup.drop_repeated_lines(docs.union(docs.limit(0))).collect():
        lines = (texts[row.doc_id - 1] or "").split("\n")
        stays = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.kept_text) == (len(lines), len(lines) - len(stays), "\n".join(stays))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).isEmpty()


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ["", " \n", "one", "one two", "One two THREE four one two three", "É é x a b c", "w " * 300]:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def brute_groups(values, max_bits):
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            least = min(group[b] for b in values if (a ^ b).bit_count() <= max_bits)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    return group


def test_close_fingerprints_are_linked(spark):
    random.seed(5)
    values = {random.getrandbits(64)}
    while len(values) < 150:
        value = random.choice(sorted(values)) if random.random() < 0.8 else random.getrandbits(64)
        for _ in range(random.randint(1, 3)):
            value ^= 1 << random.randrange(64)
        values.add(value)
    signed = {int(np.uint64(v).view(np.int64)): v for v in values}
    expected = brute_groups(sorted(values), 2)
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for hot in (1000, 3):
        roots = {r.node: r.root for r in components.connect(simhash.close_links(prints, 2, hot)).collect()}
        found = defaultdict(set)
        for v, original in signed.items():
            found[roots.get(v, v)].add(original)
        wanted = defaultdict(set)
        for v, root in expected.items():
            wanted[root].add(v)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_near_copies(documents):
    base = " ".join(f"word{k}" for k in range(400))
    docs = documents([base + " end", base + " End", "something else entirely here", None, "", base])
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert rows[1].component_id == rows[2].component_id == 1
    assert rows[4].component_id == rows[5].component_id == 4 and rows[4].fingerprint == "0" * 16
    assert rows[3].component_id == 3
    assert {r.doc_id for r in simhash.drop_near_copies(docs).collect()} >= {1, 3, 4}
    assert simhash.near_duplicates(docs.limit(0)).isEmpty()
