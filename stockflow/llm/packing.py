"""Packing of tokenised documents into training sequences along a Hilbert curve.

Each document's tokens are hashed to a vector in few dimensions, whose place on
a Hilbert curve is the document's key. Documents are range-sorted by that key
and packed in its order, so a sequence holds documents with similar words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stockflow.llm.hilbert import hilbert_keys
from stockflow.llm.words import slices, split_words
from stockflow.session import StagedTables, ship_package

DIMENSIONS, CURVE_BITS = 4, 12
# Words whose ids a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000
SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Token ids of words as bytes, computed once per word.

    The tokenizer drops white space and never joins what stands on both sides
    of it, so a text's ids are those of its words.
    """

    def __init__(self, definition: str, dtype: str):
        super().__init__()
        self.tokenizer, self.dtype = Tokenizer.from_str(definition), dtype
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def ids_of(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.dtype)

    def learn_letters(self, words: list[str]) -> None:
        """Words of letters only are encoded together and told apart by the tokens that end them."""
        ids = self.ids_of(" ".join(words))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):
            self.update((x, self.ids_of(x).tobytes()) for x in words)
            return
        ids, width = ids.tobytes(), ids.itemsize
        begin = 0
        for word, end in zip(words, (ends * width).tolist(), strict=True):
            self[word] = ids[begin:end]
            begin = end

    def look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each word."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = [x for x in words if x not in self]
        letters = [x for x in new if x.isalpha()]
        for begin in range(0, len(letters), 5000):
            self.learn_letters(letters[begin : begin + 5000])
        self.update((x, self.ids_of(x).tobytes()) for x in new if not x.isalpha())
        return list(map(self.__getitem__, words))


def fewer_words(texts: pa.Array) -> pa.Array:
    """Texts with the same ids but fewer different words.

    The tokenizer lower-cases, and it never joins signs at the end of a word to
    the letters before them. Texts that may name special tokens stay as they are.
    """
    texts = pc.fill_null(texts, "")
    if pc.any(pc.match_substring(texts, "<|")).as_py():
        return texts
    return pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([.,!#$%&*]+)(\s|$)", r"\1 \2\3")


@lru_cache(maxsize=1)
def known_words(definition: str, dtype: str) -> WordIds:
    """The memory of this Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(definition, dtype)


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def tokenise(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Token ids and place on the curve of every document.

    ``definition`` is the tokenizer's file. Returns ``doc_id``, ``curve`` and
    ``ids`` (of :func:`id_type`), ended by ``end_id``. NULL counts as empty.
    """
    size = Tokenizer.from_str(definition).get_vocab_size()
    dtype = id_type(size)
    # The file has a fixed size, a few MB, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(shared.value, dtype)
        hashed = np.random.default_rng(7).standard_normal((max(size, end_id + 1), DIMENSIONS)).astype(np.float32)
        for batch in batches:
            for part in slices(batch, "text"):
                columns = [part.column("doc_id"), *encode_slice(part.column("text"), known, hashed, end_id)]
                yield pa.record_batch(columns, ["doc_id", "curve", "ids"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id bigint, curve bigint, ids binary")


def encode_slice(texts: pa.Array, known: WordIds, hashed: np.ndarray, end_id: int) -> tuple[np.ndarray, pa.Array]:
    """Curve keys and ids of texts. Each distinct word is looked up once."""
    words = split_words(fewer_words(texts))
    found = [*known.look_up(words.vocabulary.to_pylist()), np.array([end_id], dtype=known.dtype).tobytes()]
    flat = np.frombuffer(b"".join(found), dtype=known.dtype)
    ends = np.cumsum([0, *map(len, found)]) // flat.itemsize
    # The end token stands as one more word behind each text.
    codes = np.insert(words.codes, words.starts[1:], len(found) - 1)
    starts = words.starts + np.arange(len(words.starts))
    lists = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(flat)).take(pa.array(codes))
    tokens = np.concatenate([[0], np.cumsum(np.diff(ends)[codes])])[starts]
    ids = lists.flatten().to_numpy().tobytes()
    cuts = (tokens * flat.itemsize).tolist()
    # Vectors are summed over the tokens of each word, then over the words of each text, which has one at least.
    sums = np.concatenate([np.zeros((1, DIMENSIONS)), np.cumsum(hashed[flat], axis=0, dtype=np.float64)])
    vectors = (sums[ends[1:]] - sums[ends[:-1]]).astype(np.float32)
    vectors = np.add.reduceat(vectors.take(codes, axis=0), starts[:-1], axis=0)
    return curve_keys(vectors), pa.array([ids[a:b] for a, b in pairwise(cuts)], pa.binary())


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Hilbert keys of the directions of vectors."""
    points = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)
    cells = np.clip((points + 1) / 2 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.int64)
    return hilbert_keys(cells.T, CURVE_BITS)


def cut_pieces(waiting: list[tuple], length: int) -> tuple[list[tuple], list[tuple]]:
    """Split pieces ``(doc_id, start, ids, doc_tokens)`` after ``length`` tokens."""
    taken, room = [], length
    for k, (doc_id, start, ids, n) in enumerate(waiting):
        if len(ids) >= room:
            rest = [(doc_id, start + room, ids[room:], n)] if len(ids) > room else []
            return [*taken, (doc_id, start, ids[:room], n)], rest + waiting[k + 1 :]
        taken.append((doc_id, start, ids, n))
        room -= len(ids)
    return taken, []


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end_id: int = 2
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Documents are cut where a sequence is full, so sequences have no padding;
    what is left at the end of a task's range fills sequences whose lengths are
    powers of two. Returns one row per piece: ``doc_id``, ``start`` (tokens of
    its document before it), ``length``, ``ids`` (little-endian, four bytes
    each), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A NULL
    or empty text is the end token alone. Rows that repeat an id are packed one
    by one. Other columns are ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as source:
        definition = source.read()
    dtype = id_type(Tokenizer.from_str(definition).get_vocab_size())
    staged = StagedTables(docs.sparkSession, "tokens")
    # Written once: range partitioning reads its input twice.
    tokens = staged.write(tokenise(docs, definition, end_id), compression="zstd")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        waiting, held = [], 0

        def close(size: int) -> list[tuple]:
            nonlocal waiting, held, sequence
            pieces, waiting = cut_pieces(waiting, size)
            held, sequence, offset, rows = held - size, sequence + 1, 0, []
            for doc_id, start, ids, n in pieces:
                rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), n, sequence - 1, offset))
                offset += len(ids)
            return rows

        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(ids.as_py(), dtype=dtype)
                waiting.append((doc_id, 0, ids, len(ids)))
                held += len(ids)
                while held >= length:
                    rows += close(length)
            yield _rows(rows)
        rows = []
        while held:
            rows += close(1 << (held.bit_length() - 1))
        yield _rows(rows)

    return (
        tokens.repartitionByRange("curve", "doc_id")
        .sortWithinPartitions("curve", "doc_id")
        .select("doc_id", "ids")
        .mapInArrow(pack, SCHEMA)
    )


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(names)
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
