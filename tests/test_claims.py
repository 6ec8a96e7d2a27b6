"""Claims on unique keys against deciding them one by one."""

import random

import pytest

from stockflow.operators.claims import settle_claims


def one_by_one(held, requests):
    held, out = dict(held), {}
    for seq, entry, key in sorted(requests):
        out[seq] = key is None or all(k != key for e, k in held.items() if e != entry)
        if out[seq]:
            held[entry] = key
    return out


@pytest.mark.parametrize("last_rows", [0, 1000])
@pytest.mark.parametrize("seed", [1, 2])
def test_claims_equal_deciding_one_by_one(spark, last_rows, seed):
    random.seed(seed)
    keys = [None, "hot", *"abcdefghij", *[f"only {k}" for k in range(40)]]
    held = [(k, random.choice(keys)) for k in range(30)]
    requests = [(seq, random.choice([*range(30), 100 + seq]), random.choice([*keys, "hot"])) for seq in range(150)]
    found = settle_claims(spark.createDataFrame(held, "entry long, key string"), spark.createDataFrame(requests, "seq long, entry long, key string"), last_rows)
    assert {r.seq: r.accepted for r in found.collect()} == one_by_one(held, requests)


def test_an_edit_frees_a_key_for_a_later_one(spark):
    held = spark.createDataFrame([(1, "x"), (2, "y")], "entry long, key string")
    requests = spark.createDataFrame([(0, 2, "x"), (1, 1, "z"), (2, 2, "x"), (3, 3, "y"), (4, 1, "x")], "seq long, entry long, key string")
    for last_rows in (0, 100):
        found = settle_claims(held, requests, last_rows)
        assert {r.seq: r.accepted for r in found.collect()} == {0: False, 1: True, 2: True, 3: True, 4: False}
    assert settle_claims(held, requests.limit(0)).isEmpty()
