"""Toxicity of whole texts, scored after disguised words are restored.

Words that imitate letters with digits and signs, stretch them or space them out
are first restored (see ``deobfuscate``). Labelled documents then show which words
and word beginnings are far more common in toxic texts than in others, and how
many of them, in a text of what length, make it toxic.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.deobfuscate import IMITATED, LETTERS, Restorer, fit_characters
from stockflow.llm.words import Words, slices, split_words
from stockflow.session import ship_package

# Lengths of the word beginnings that are looked at; 0 is the whole word.
BEGINNINGS = (0, 3, 4, 5, 6, 7, 8)
EDGES = ".,;:!?\"'()[]{}<>#%&*|$~`-_"
# A sign that imitates a letter, any sign between letters, or a doubled letter.
DISGUISED = "|".join(["[a-zß-ÿ][^a-zß-ÿœ]+[a-zß-ÿ]", *map(re.escape, IMITATED), *(x * 2 for x in LETTERS)])


def plain_words(texts: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words in lower case without signs at their edges, disguised ones restored too.

    Returns the text of each word, its code and the vocabulary. Runs of single
    characters are read as one word as well, from each of their characters on.
    """
    words = split_words(texts)
    owner = words.owner
    lower = pc.utf8_lower(words.vocabulary)
    stripped = pc.utf8_trim(lower, characters=EDGES)
    # "$tupid" loses its first letter when signs are stripped, so restoring starts from the whole word.
    hidden = np.flatnonzero(pc.match_substring_regex(lower, DISGUISED).to_numpy(zero_copy_only=False))
    restored = [restorer.restore(x) for x in lower.take(pa.array(hidden)).to_pylist()]
    # Readings that only repeat the stripped word would count it twice.
    new = np.array([x.strip(EDGES) != y for x, y in zip(restored, stripped.take(pa.array(hidden)).to_pylist(), strict=True)], dtype=bool)
    hidden, restored = hidden[new], [x for x, other in zip(restored, new, strict=True) if other]
    place = np.full(len(lower), -1)
    place[hidden] = np.arange(len(hidden))
    again = np.flatnonzero(place[words.codes] >= 0)
    spaced = list(spaced_words(words, lower, restorer))
    vocabulary = pa.concat_arrays([stripped.cast(pa.large_string()), pa.array(restored + [w for _, w in spaced], pa.large_string())])
    codes = [words.codes, len(lower) + place[words.codes[again]], len(lower) + len(restored) + np.arange(len(spaced))]
    owners = [owner, owner[again], np.array([t for t, _ in spaced], dtype=np.int64)]
    return np.concatenate(owners), np.concatenate(codes), vocabulary


def spaced_words(words: Words, lower: pa.Array, restorer: Restorer, least: int = 3, longest: int = 24) -> Iterator[tuple[int, str]]:
    """Text and reading of runs of at least ``least`` single characters, from each start on.

    ``longest`` is how far one reading goes; the next starts cover what follows.
    """
    single = pc.equal(pc.utf8_length(lower), 1).to_numpy(zero_copy_only=False)[words.codes]
    owner = words.owner
    same = np.concatenate([[False], single[1:] & single[:-1] & (owner[1:] == owner[:-1])])
    starts = np.flatnonzero(single & ~same)
    ends = np.append(np.flatnonzero(~same), len(single))
    ends = ends[np.searchsorted(ends, starts, side="right")]
    for begin, end in zip(starts[ends - starts >= least], ends[ends - starts >= least], strict=True):
        letters = lower.take(pa.array(words.codes[begin:end])).to_pylist()
        for k in range(end - begin - least + 1):
            yield int(owner[begin]), restorer.restore("".join(letters[k : k + longest]))


def beginnings(vocabulary: pa.Array, length: int) -> pa.Array:
    """Whole words marked by a space, or the first ``length`` characters of longer words."""
    if not length:
        return pc.binary_join_element_wise(vocabulary, pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string()))
    return pc.if_else(pc.greater_equal(pc.utf8_length(vocabulary), length), pc.utf8_slice_codeunits(vocabulary, 0, length), pa.scalar(None, pa.large_string()))


@dataclass
class ToxicityModel:
    """Character model, signs of toxicity with their precision, and weights of a text's marks."""

    characters: np.ndarray
    signs: dict[str, float]
    weights: np.ndarray


def text_marks(texts: pa.Array, restorer: Restorer, signs: pa.Array, precision: np.ndarray) -> np.ndarray:
    """A row per text: one, length, marked words, different marked words, and the strongest sign.

    ``precision`` belongs to ``signs`` and ends with a zero for words that are none.
    """
    owner, codes, vocabulary = plain_words(texts, restorer)
    strength = np.zeros(len(vocabulary))
    for length in BEGINNINGS:
        at = pc.fill_null(pc.index_in(beginnings(vocabulary, length), value_set=signs), -1)
        strength = np.maximum(strength, precision[at.to_numpy(zero_copy_only=False)])
    n = len(texts)
    marked = np.flatnonzero(strength[codes] > 0)
    different = np.unique(owner[marked] * max(1, len(vocabulary)) + codes[marked]) // max(1, len(vocabulary))
    strongest = np.zeros(n)
    np.maximum.at(strongest, owner[marked], strength[codes[marked]])
    sizes = [np.bincount(x, minlength=n) for x in (owner, owner[marked], different)]
    return np.stack([np.ones(n), *map(np.log1p, sizes), strongest], axis=1)


def fit_marks(marks: np.ndarray, labels: np.ndarray, decay: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(marks.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(marks @ weights, -30, 30)))
        curve = marks.T @ (marks * (p * (1 - p))[:, None]) + decay * np.eye(len(weights))
        weights -= np.linalg.solve(curve, marks.T @ (p - labels) + decay * weights)
    return weights


def _sign_counts(rows: DataFrame, characters: np.ndarray) -> DataFrame:
    """``sign``, ``toxic`` and ``clean``: different words with that sign, summed over documents of either label."""
    shared = rows.sparkSession.sparkContext.broadcast(characters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                owner, codes, vocabulary = plain_words(part.column("text"), restorer)
                size = max(1, len(vocabulary))
                held = np.unique(owner * size + codes)
                toxic = part.column("label").to_numpy(zero_copy_only=False)[held // size] > 0
                totals = [np.bincount(held[x] % size, minlength=size) for x in (toxic, ~toxic)]
                for length in BEGINNINGS:
                    coded = beginnings(vocabulary, length).dictionary_encode()
                    sign = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False)
                    valid = sign >= 0
                    counts = [np.bincount(sign[valid], weights=x[: len(sign)][valid], minlength=len(coded.dictionary)).astype(np.int64) for x in totals]
                    yield pa.record_batch([coded.dictionary.cast(pa.string()), *map(pa.array, counts)], ["sign", "toxic", "clean"])

    found = rows.select("text", "label").mapInArrow(count, "sign string, toxic bigint, clean bigint")
    return found.groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _find_signs(rows: DataFrame, characters: np.ndarray, lift: float, min_evidence: float) -> dict[str, float]:
    counts = _sign_counts(rows, characters)
    total = counts.where("sign like '% '").agg(F.sum("toxic"), F.sum("clean")).first()
    if not total or not total[0] or not total[1]:
        return {}
    base = total[0] / (total[0] + total[1])
    n, t = F.col("toxic") + F.col("clean"), F.col("toxic")
    evidence = t * F.log(t / n / base) + F.when(t < n, (n - t) * F.log((n - t) / n / (1 - base))).otherwise(0.0)
    common = counts.where((t * (1 - base) >= lift * base * F.col("clean")) & (t > 0)).withColumn("evidence", evidence)
    found = common.where(F.col("evidence") >= min_evidence).collect()
    return {r["sign"]: (r["toxic"] + base) / (r["toxic"] + r["clean"] + 1) for r in found}


def fit_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    max_rows: int = 6000,
    lift: float = 10.0,
    min_evidence: float = 12.0,
) -> ToxicityModel:
    """Learn from labelled documents; the character model is counted over all of ``docs``.

    ``labelled`` has ``doc_id`` and ``label``. At most ``max_rows`` documents of each
    label are read, chosen by a hash of their id. A word or word beginning is a
    sign if it is at least ``lift`` times as common in toxic texts and if chance
    would give that with a log probability below ``-min_evidence``. Their number is
    bounded by the words of the documents read.
    """
    ship_package(docs.sparkSession)
    characters = fit_characters(docs)
    known = labelled.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("label = 1").orderBy(*order).limit(max_rows).union(known.where("label = 0").orderBy(*order).limit(max_rows))
    # max_rows bounds the broadcast side.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = ToxicityModel(characters, _find_signs(rows, characters, lift, min_evidence), np.array([-3.0, 0, 0, 0, 0]))
    marked = _marks(rows, model).toArrow()
    if marked.num_rows:
        marks = np.array(marked["marks"].to_pylist())
        model.weights = fit_marks(marks, marked["label"].to_numpy())
    return model


def _marks(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """``label`` and the marks of each text."""
    marks = _marks_column(rows, model)
    return rows.select("label", marks("text").alias("marks"))


def _marks_column(rows: DataFrame, model: ToxicityModel) -> Callable:
    """A function from a text column to the marks of its texts."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(shared.value.characters)
        signs = pa.array(list(shared.value.signs), pa.large_string())
        precision = np.append(np.array(list(shared.value.signs.values()), dtype=np.float64), 0.0)
        for texts in batches:
            parts = slices(pa.record_batch([texts], ["text"]), "text")
            marks = [x for part in parts for x in text_marks(part.column(0), restorer, signs, precision)]
            yield pa.array(marks, pa.list_(pa.float64()))

    return compute


def toxicity_of(docs: DataFrame, model: ToxicityModel) -> Column:
    """The score of the column ``text``, from 0 to 1; NULL counts as empty."""
    marks = _marks_column(docs, model)(F.col("text"))
    weights = F.array(*[F.lit(float(w)) for w in model.weights])
    margin = F.aggregate(F.zip_with(marks, weights, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return 1 / (1 + F.exp(-margin))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every whole text.

    NULL and empty texts have no marks and score low; repeated rows get equal
    scores; other columns are ignored; an empty table gives an empty result.
    """
    return docs.select("doc_id", toxicity_of(docs, model).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows that score below ``threshold``, with all columns.

    NULL and empty texts stay, and repeated rows share their fate. An empty table gives an
    empty result.
    """
    return docs.where(toxicity_of(docs, model) < threshold)
