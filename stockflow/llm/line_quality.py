"""Quality rules with the frequency of lines across documents.

Lines that many documents of one host carry are boilerplate. They are removed,
and a document that consists mostly of them is rejected, as are documents that
are too short or repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text import BLANKS, digest_pair, line_key, split_lines
from stockflow.llm.words import Words, slices, split_words, sum_by_text
from stockflow.session import StagedTables, ship_package

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LINE = ["host", "digest_a", "digest_b"]


def repeated_words(words: Words, window: int = 3) -> np.ndarray:
    """Per text, the words that lie in a window which the text holds at least twice."""
    n = len(words.codes)
    if n < window:
        return np.zeros(len(words.counts), dtype=np.int64)
    owner = words.owner
    inside = np.flatnonzero(owner[: n - window + 1] == owner[window - 1 :])
    # Code each window exactly: combine a code with the next word, renumber, repeat.
    code = owner[inside]
    for k in range(window):
        code = pd.factorize(code * len(words.vocabulary) + words.codes[inside + k])[0]
    again = inside[np.bincount(code)[code] > 1]
    covered = np.zeros(n, dtype=bool)
    for k in range(window):
        covered[again + k] = True
    return sum_by_text(words, covered)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    lists = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
    lines, starts = lists.flatten(), lists.offsets.to_numpy()
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    coded = lines.filter(pa.array(filled)).dictionary_encode()
    pairs = owner[filled] * max(1, len(coded.dictionary)) + coded.indices.to_numpy(zero_copy_only=False)
    repeated = pd.Series(pairs).duplicated().to_numpy()
    return np.bincount(owner[filled][repeated], minlength=len(texts))


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    words = split_words(texts)
    length = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64)
    return [
        words.counts,
        sum_by_text(words, length[words.codes]),
        sum_by_text(words, symbols[words.codes]),
        repeated_lines(texts),
        repeated_words(words),
    ]


def remove_lines(texts: pa.Array, removed: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts without the lines at the positions in ``removed``, and the share of characters lost.

    Positions count from 0; NULL there leaves the text as it is. White space at
    the ends of lines doesn't count as characters.
    """
    lost, chosen = np.zeros(len(texts)), removed.is_valid()
    if not chosen.true_count:
        return texts, lost
    lists = pc.split_pattern(texts.filter(chosen), "\n")
    lines, starts = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    positions = removed.filter(chosen)
    gone = np.repeat(starts[:-1], pc.list_value_length(positions).to_numpy()) + positions.flatten().to_numpy()
    stays = np.ones(len(lines), dtype=bool)
    stays[gone] = False
    chars = pc.utf8_length(pc.utf8_trim(lines, characters=BLANKS)).to_numpy()
    before, left = (np.concatenate([[0], np.cumsum(x)]) for x in (chars, stays))
    removed_before = np.concatenate([[0], np.cumsum(chars * ~stays)])
    lost[chosen.to_numpy(zero_copy_only=False)] = np.diff(removed_before[starts]) / np.maximum(1, np.diff(before[starts]))
    rest = pa.ListArray.from_arrays(pa.array(left[starts], pa.int32()), lines.filter(pa.array(stays)))
    return pc.replace_with_mask(texts, chosen, pc.binary_join(rest, "\n")), lost


def frequent_lines(docs: DataFrame, host: str, max_host_share: float, min_docs: int) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the text) and ``removed``: the positions of its frequent lines.

    A line is frequent if at least ``min_docs`` documents of a host hold it and
    they are more than ``max_host_share`` of the host's documents, so the verdict
    doesn't depend on how much of a host was collected. Copies of one text count
    as often as they occur. A frequent line stays in the first document of the
    host, so no passage is lost altogether. Documents without frequent lines are
    left out.
    """
    staged = StagedTables(docs.sparkSession, "line-quality")
    name = F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")
    # Stored, so that its size is known and a short list of hosts is broadcast.
    hosts = staged.write(docs.groupBy(name).agg(F.count_distinct("doc_id").alias("host_docs")))
    lines = docs.select("doc_id", name, F.xxhash64("text").alias("content"), F.posexplode(split_lines(F.col("text"))).alias("at", "line"))
    lines = lines.select("doc_id", "host", "content", "at", line_key(F.col("line")).alias("key")).where("key <> ''")
    lines = staged.write(lines.select("doc_id", "host", "content", "at", *digest_pair(F.col("key"))))
    frequent = (
        lines.select(*LINE, "doc_id")
        .distinct()
        .groupBy(*LINE)
        .agg(F.count("doc_id").alias("n_docs"), F.min("doc_id").alias("first_id"))
        .where(F.col("n_docs") >= min_docs)
        .join(hosts, "host")
        .where(F.col("n_docs") > max_host_share * F.col("host_docs"))
    )
    frequent = staged.write(frequent.select(*LINE, "first_id"))
    found = lines.join(frequent, LINE).where("doc_id <> first_id")
    return staged.write(found.groupBy("doc_id", "content").agg(F.collect_set("at").alias("removed")))


def remove_and_count(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without the lines in ``removed``, ``lost``, and the counts named in ``COUNTS`` for the whole text."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts = [pa.array(x, pa.int64()) for x in text_counts(part.column("text"))]
                texts, lost = remove_lines(part.column("text"), part.column("removed"))
                yield pa.record_batch([part.column("doc_id"), texts, pa.array(lost), *counts], ["doc_id", "text", "lost", *COUNTS])

    schema = "doc_id bigint, text string, lost double, " + ", ".join(f"{name} bigint" for name in COUNTS)
    return docs.select("doc_id", "text", "removed").mapInArrow(compute, schema)


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_host_share: float = 0.05,
    min_docs: int = 5,
    max_lost: float = 0.5,
) -> DataFrame:
    """Every document without its frequent lines, with counts and a verdict.

    Returns ``doc_id``, ``text`` without the frequent lines, the counts for the
    whole text, ``base_failed`` (the whole text has fewer than ``min_words``
    words, or more than ``max_repeated_percent`` of them in repeated windows),
    ``kept`` and ``lost``: the share of its characters that stood in frequent
    lines. A document isn't kept if the base rules fail or if it lost more than
    ``max_lost``. NULL and empty texts have no words
    and fail. A NULL host is a host of its own. Other columns are ignored; an empty table gives an empty result.
    """
    removed = frequent_lines(docs, host, max_host_share, min_docs)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    # The removed lines grow with the corpus, so they are never broadcast; texts are dealt but not sorted.
    rows = remove_and_count(texts.join(removed.hint("shuffle_hash"), ["doc_id", "content"], "left"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return rows.select("doc_id", "text", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("lost") <= max_lost)).alias("kept"), "lost")
