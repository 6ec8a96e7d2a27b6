"""Ranked search, spelling variants and fingerprints against brute force on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import fingerprints, search, spelling


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def made_up_texts(n, seed=3):
    """Texts of a few hundred words whose frequencies fall off steeply."""
    random.seed(seed)
    vocabulary = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(300)]
    weights = [1 / (k + 1) for k in range(300)]
    return [" ".join(random.choices(vocabulary, weights, k=random.randint(1, 400))) for _ in range(n)]


def ranked(texts, query, k):
    counts = {i: Counter(re.findall(search.TERM, ascii_lower(x or ""))) for i, x in texts}
    documents, length = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    scores = []
    for i, own in counts.items():
        score = 0
        for term in re.findall(search.TERM, ascii_lower(query or "")):
            held = sum(term in c for c in counts.values())
            if own[term]:
                size = 25 + 75 * own.total() * documents // length
                score += math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) * (10**9 * own[term] // (1000 * own[term] + 8 * size))
        if score:
            scores.append((-score, i))
    return [(rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]


@pytest.mark.parametrize("block,slice_bytes", [(128, 1 << 24), (4, 20_000)])
def test_search_equals_scoring_everything(spark, documents, monkeypatch, block, slice_bytes):
    texts = [*made_up_texts(150), None, "", " \n", "W1 W1", "W1 W1", "x" * 5000]
    queries = ["W1 W5 W90", "w7é w14é W3 W3 W200", "absent", None, "", "W0 W1 W2 W3 W4 W5 W250 W251", "x" * 5000]
    docs = documents(texts).withColumn("score", F.lit("another column"))
    items = spark.createDataFrame([(k, x, "extra") for k, x in enumerate(queries)], "item_id bigint, text string, rank string")
    # Small blocks and segments, built and searched here, so that lists are cut often.
    monkeypatch.setattr(search, "BLOCK", block)
    found = defaultdict(list)
    if block == 128:
        for r in search.rank_documents(docs, items.union(items), 5).collect():
            found[r.item_id].append((r.rank, r.doc_id, r.score))
    else:
        found = search_here(texts, queries, slice_bytes)
    for k, query in enumerate(queries):
        assert sorted(found[k]) == ranked(list(enumerate(texts, 1)), query, 5)


def search_here(texts, queries, slice_bytes):
    """Search segments of about ``slice_bytes`` bytes one after another in this process."""
    import pyarrow as pa

    from stockflow.llm.terms import in_terms, split_terms
    from stockflow.llm.words import slices

    batch = pa.record_batch([pa.array(range(1, len(texts) + 1)), pa.array(texts, pa.string())], ["doc_id", "text"])
    rows = [search.index_segment(x.column(0), split_terms(x.column(1), in_terms), None) for x in slices(batch, "text", slice_bytes)]
    segments = [{x: search._one_row(v)[0] for x, v in row.items()} for row in rows]
    held = Counter()
    for row in rows:
        held.update(dict(zip(row["terms"].to_pylist(), row["holders"].tolist(), strict=True)))
    documents, length = sum(int((r["lengths"] > 0).sum()) for r in rows), sum(int(r["lengths"].sum()) for r in rows)
    out = {}
    for k, query in enumerate(queries):
        terms = Counter(x for x in re.findall(search.TERM, ascii_lower(query or "")) if held[x])
        weights = [n * math.floor(1000 * math.log((2 * documents + 2) / (2 * held[x] + 1))) for x, n in terms.items()]
        asked = search.Searches([k], np.array([0, len(terms)]), pa.array(list(terms), pa.large_string()), np.array(weights, dtype=np.int64), documents, length)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for segment in segments:
            new = search.Segment(segment, asked).search(0, 5, int(scores[-1]) if len(scores) == 5 else 1)
            ids, scores = np.concatenate([ids, new[0]]), np.concatenate([scores, new[1]])
            best = search.best_first(ids, scores, 5)
            ids, scores = ids[best], scores[best]
        out[k] = [(rank + 1, i, s) for rank, (i, s) in enumerate(zip(ids.tolist(), scores.tolist(), strict=True))]
    return out


def test_search_of_empty_tables(documents):
    docs = documents(["a b", "b"])
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert search.rank_documents(docs.limit(0), items).isEmpty()
    assert search.rank_documents(docs, items.limit(0)).isEmpty()


def test_packed_numbers():
    values = np.array([0, 1, 127, 128, 300, 16383, 16384, 2**40, 5], dtype=np.int64)
    data, sizes = search.pack_numbers(values)
    assert sizes.tolist() == [1, 1, 1, 2, 2, 2, 3, 6, 1]
    assert search.unpack_numbers(data).tolist() == values.tolist()


def edits(word, letters):
    for k in range(len(word) + 1):
        yield from (word[:k] + x + word[k:] for x in letters)
        if k < len(word):
            yield word[:k] + word[k + 1 :]
            yield from (word[:k] + x + word[k + 1 :] for x in letters)


def test_spelling_variants_equal_trying_every_edit(spark):
    random.seed(8)
    words = {"".join(random.choices("abé", k=random.randint(1, 5))): random.choice([5, 6, 30, 200, 2000]) for _ in range(150)}
    rows = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()}
    assert rows.keys() == words.keys()
    near = {w: {x for x in edits(w, "abé") if x in words and x != w} for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: x if x and words[x] >= 5 * words[w] else None for w, x in best.items()}
    for word, row in rows.items():
        root = word
        while form[root]:
            root = form[root]
        assert tuple(row) == (word, words[word], len(near[word]), form[word], form[word] and words[form[word]], root)


def test_counted_words(documents):
    texts = ["Straßen STRASSEN straßen×x1straßen"] * 3 + [None, "", "short", "Łstraßen \x00straßen"]
    docs = documents(texts).withColumn("word", F.lit(1))
    assert {tuple(r) for r in spelling.count_words(docs, 6, 3).collect()} == {("straßen", 8), ("strassen", 3), ("straßen×x", 3)}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).isEmpty()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_tell_how_alike_texts_are(documents):
    long = made_up_texts(1, seed=5)[0] + " " + " ".join(f"n{k}" for k in range(3000))
    texts = [None, "", " \t", "one", "One two", "a b c d e f", " a  b c\nd E f ", "a b c d e g", long, long + " end " + " ".join(f"m{k}" for k in range(1000))]
    docs = documents(texts).withColumn("fingerprint", F.lit("replaced"))
    prints = fingerprints.fingerprint_texts(docs).select("doc_id", "fingerprint").collect()
    prints = {r.doc_id: r.fingerprint for r in prints}
    assert prints[1] == prints[2] == prints[3] == [] and prints[6] == prints[7] and len(prints[9]) == 128
    pairs = fingerprints.fingerprint_texts(docs).select("doc_id", "fingerprint")
    pairs = pairs.crossJoin(pairs.toDF("other_id", "other"))
    rows = pairs.select("doc_id", "other_id", fingerprints.compared(F.col("fingerprint"), F.col("other")).alias("x"), fingerprints.shingle_count(F.col("fingerprint")).alias("n"))
    for r in rows.collect():
        a, b = shingles(texts[r.doc_id - 1]), shingles(texts[r.other_id - 1])
        assert r.x.resemblance == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0 if len(a | b) <= 128 else 0.12)
        assert r.x.containment == pytest.approx(len(a & b) / len(a) if a else 1.0, abs=0 if len(a | b) <= 128 else 0.25)
        assert r.n == pytest.approx(len(a), rel=0 if len(a) < 128 else 0.25)


def test_fingerprints_of_parts_merge(spark):
    words = [f"w{k}" for k in range(900)]
    # Parts overlap by four words, so together they have the shingles of the whole.
    parts = [("long", " ".join(words[k : k + 104])) for k in range(0, 900, 100)] + [("empty", ""), ("empty", None), (None, "a b")]
    rows = fingerprints.fingerprint_texts(spark.createDataFrame(parts, "name string, text string"))
    merged = {r.name: r.fingerprint for r in fingerprints.merge_parts(rows, "name").collect()}
    whole = spark.createDataFrame([("long", " ".join(words)), (None, "a b")], "name string, text string")
    assert merged == {r.name: r.fingerprint for r in fingerprints.fingerprint_texts(whole).collect()} | {"empty": []}
