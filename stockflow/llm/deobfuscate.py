"""Restoring disguised words through a noisy channel.

A disguised word is read as a lattice: each character may stand for itself, for
the letters it imitates, for a repetition of the letter before it, or for nothing
but a separator. Viterbi search picks the reading that a character language model
of the corpus and the channel's costs like best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import slices
from stockflow.session import ship_package

# The model's letters. Everything else is one further symbol, 0, which also
# stands between words.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâäãåæçèéêëìíîïñòóôöõøœùúûüýÿ"
SYMBOLS = 64
# Letters that digits and signs imitate.
IMITATED = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
SEPARATORS = set(".-_*,'/\\~^#%&:;+|!$ ")
# Log costs of reading a sign as a letter, of dropping a separator or a repeated
# letter, and of leaving a sign as it is.
IMITATION, DROPPED, REPEATED, LITERAL = -1.0, -1.5, -0.7, -9.0

_CODE = np.zeros(0x250, dtype=np.int64)
for _k, _letter in enumerate(LETTERS):
    _CODE[ord(_letter)] = _k + 1
    if len(_letter.upper()) == 1 and ord(_letter.upper()) < len(_CODE):
        _CODE[ord(_letter.upper())] = _k + 1


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each run of three symbols occurs in the texts."""
    joined = "  ".join(["", *(x.as_py() or "" for x in texts), ""])
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")
    code = _CODE[np.where(points < len(_CODE), points, 0)]
    return np.bincount(code[:-2] << 12 | code[1:-1] << 6 | code[2:], minlength=SYMBOLS**3)


def fit_characters(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a symbol after two others, counted over all whole texts.

    The table has 64 entries for each of three positions (1 MB), whatever the
    corpus; tasks add up their counts before they send them.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += trigram_counts(part.column("text"))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["run", "n"])

    counts = docs.select("text").mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(SYMBOLS**3)
    table[counts["run"].to_numpy()] = counts["n"].to_numpy()
    return log_probabilities(table.reshape(SYMBOLS, SYMBOLS, SYMBOLS))


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Trigram estimates that lean on bigrams, and those on single symbols, where counts are few."""
    one = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + SYMBOLS)
    two = counts.sum(axis=0)
    two = (two + 5 * one) / (two.sum(axis=1, keepdims=True) + 5)
    three = (counts + 5 * two) / (counts.sum(axis=2, keepdims=True) + 5)
    return np.log(three).astype(np.float32)


def readings(word: str) -> Iterator[list[tuple[str, float]]]:
    """What each character of a word may stand for, with its cost; "" drops it."""
    before = ""
    for char in word:
        options = [(char, 0.0 if char in LETTERS else LITERAL)]
        options += [(letter, IMITATION) for letter in IMITATED.get(char, "")]
        if char == before:
            options.append(("", REPEATED))
        elif char in SEPARATORS:
            options.append(("", DROPPED))
        before = char
        yield options


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest reading of a lower-case word; time and memory grow with its length only."""
    # A state is the last two symbols. Texts are linked lists, so that paths share their beginnings.
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for options in readings(word):
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in best.items():
            for letter, cost in options:
                if letter:
                    code = int(_CODE[ord(letter)]) if ord(letter) < len(_CODE) else 0
                    state, value, path = (b, code), score + cost + float(model[a, b, code]), (text, letter)
                else:
                    state, value, path = (a, b), score + cost, text
                if state not in reached or value > reached[state][0]:
                    reached[state] = (value, path)
        best = reached
    _, path = max(((score + float(model[a, b, 0]), text) for (a, b), (score, text) in best.items()), key=lambda x: x[0])
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


class Restorer:
    """Remembers restored words, since disguises repeat."""

    def __init__(self, model: np.ndarray):
        self.restore = lru_cache(maxsize=100_000)(lambda word: restore(word, model))
