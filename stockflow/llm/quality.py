"""Text quality by a factorisation machine.

Each document is a short vector: the mix of its words, hashed into buckets, and
statistics of its structure and metadata. The machine adds a weight for every
entry and, through low-rank vectors, one for every pair of entries. Pairs cost no
more than entries: their sum is half of the square of the summed vectors less the
sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import slices, split_words, sum_by_text
from stockflow.session import ship_package

BUCKETS, RANK = 1024, 8
# Characters whose share of a text is a statistic of its own.
SHARES = ["[A-Z]", "[0-9]", "[#*$%&<>]", "[|]", "[!?]", "[.,;:]", "[^ -~]"]
STATISTICS = len(SHARES) + 6


def text_vectors(texts: pa.Array, declared_chars: np.ndarray) -> np.ndarray:
    """A row per text: square roots of word shares by bucket, then the statistics."""
    words = split_words(texts)
    n, count = len(texts), np.maximum(words.counts, 1)
    hashed = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False)) % BUCKETS
    places = words.owner * BUCKETS + hashed[words.codes].astype(np.int64)
    mix = np.bincount(places, minlength=n * BUCKETS).reshape(n, BUCKETS)
    length = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = np.maximum(sum_by_text(words, length[words.codes]), 1)
    shares = []
    for pattern in SHARES:
        found = pc.count_substring_regex(words.vocabulary, pattern).to_numpy(zero_copy_only=False).astype(np.int64)
        shares.append(sum_by_text(words, found[words.codes]) / chars)
    lines = pc.count_substring(pc.fill_null(texts, ""), "\n").to_numpy(zero_copy_only=False) + 1
    statistics = [
        np.log1p(words.counts),
        chars / count,
        (mix > 0).sum(axis=1) / np.minimum(count, BUCKETS),
        mix.max(axis=1) / count,
        np.log(count / lines),
        np.log1p(declared_chars) - np.log1p(chars),
        *shares,
    ]
    return np.concatenate([np.sqrt(mix / count[:, None]), np.stack(statistics, axis=1)], axis=1).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Weights of a trained machine; ``centre`` and ``scale`` are those of the statistics."""

    centre: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def standardised(self, vectors: np.ndarray) -> np.ndarray:
        out = vectors.copy()
        out[:, BUCKETS:] = np.clip((out[:, BUCKETS:] - self.centre) / self.scale, -4, 4)
        return out

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of standardised rows, in time linear in their entries."""
        summed = x @ self.factors
        return self.bias + x @ self.weights + 0.5 * (summed**2 - x**2 @ self.factors**2).sum(axis=1)

    def score(self, vectors: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.standardised(vectors)), -30, 30)))


def train(vectors: np.ndarray, labels: np.ndarray, epochs: int = 40, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Fit a machine to 0/1 labels by Adam on the logistic loss. The result is the same on every run."""
    random = np.random.default_rng(11)
    statistics = vectors[:, BUCKETS:]
    fm = FactorisationMachine(
        statistics.mean(axis=0), statistics.std(axis=0) + 1e-3, 0.0,
        np.zeros(vectors.shape[1], np.float32), random.normal(0, 0.02, (vectors.shape[1], RANK)).astype(np.float32),
    )
    x, y = fm.standardised(vectors), labels.astype(np.float32)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1), fm.weights, fm.factors)]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 256)):
            part, step = x[rows], step + 1
            error = (1 / (1 + np.exp(-np.clip(fm.margin(part), -30, 30))) - y[rows]) / len(rows)
            pairs = part.T @ (error[:, None] * (part @ fm.factors)) - fm.factors * (part.T**2 @ error)[:, None]
            slopes = [np.array([error.sum()]), part.T @ error + decay * fm.weights, pairs + decay * fm.factors]
            moves = []
            for (mean, square), slope in zip(moments, slopes, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                moves.append(rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8))
            fm.bias -= float(moves[0][0])
            fm.weights -= moves[1]
            fm.factors -= moves[2]
    return fm


def _vectors_of(batch: pa.RecordBatch) -> np.ndarray:
    declared = pc.fill_null(batch.column("n_chars"), 0).to_numpy(zero_copy_only=False)
    return text_vectors(batch.column("text"), np.maximum(declared, 0))


def fit_quality(docs: DataFrame, labelled: DataFrame, max_rows: int = 8000) -> FactorisationMachine:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labelled`` has ``doc_id`` and ``label`` (0 or 1). The chosen rows' vectors, 4 KB
    each, are all that reaches the driver. Labels of unknown documents are ignored.
    """
    ship_package(docs.sparkSession)
    chosen = labelled.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [x.tobytes() for x in _vectors_of(part)]
                yield pa.record_batch([part.column("doc_id"), part.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "vector"])

    # max_rows bounds the broadcast side.
    rows = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("doc_id", F.col("label").cast("int").alias("label"), "text", F.col("n_chars").cast("bigint").alias("n_chars"))
    table = rows.mapInArrow(compute, "doc_id bigint, label int, vector binary").toArrow().sort_by("doc_id")
    if not table.num_rows:
        return FactorisationMachine(np.zeros(STATISTICS), np.ones(STATISTICS), 0.0, np.zeros(BUCKETS + STATISTICS), np.zeros((BUCKETS + STATISTICS, RANK)))
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), dtype=np.float32).reshape(table.num_rows, -1)
    return train(vectors, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    Reads ``doc_id``, ``text`` and ``n_chars``. NULL counts as an empty text, which
    is scored like any other; repeated rows get equal scores; an empty table gives
    an empty result.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score = shared.value.score(_vectors_of(part)).astype(np.float64)
                yield pa.record_batch([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    rows = docs.select("doc_id", "text", F.col("n_chars").cast("bigint").alias("n_chars"))
    return rows.mapInArrow(compute, "doc_id bigint, score double")
