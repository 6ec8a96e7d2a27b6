"""SentencePiece encoding and decoding by streaming Viterbi search.

The search keeps one best path to each character boundary and looks back no
further than the longest piece. Whenever the paths to all boundaries that a later
piece can start from run through one boundary, the ids before it are final: they
are committed, and the text before it is forgotten. Memory is therefore bounded
by the longest piece, not by the text.

Models of type unigram take the path with the highest sum of scores. Models of
type BPE have one valid path: text is a sequence of merged pieces exactly if each
two neighbours, merged on their own, stay the same two pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import slices
from stockflow.session import ship_package

SPACE = "▁"
UNKNOWN_COST = 10.0
# About how many bytes of words and of tested pairs a task remembers, and what each entry takes besides its text.
REMEMBERED, ENTRY = 100 << 20, 200

EMPTY = pa.array([], pa.list_(pa.int32()))
# The path to a boundary: its score, its last piece, and how far back pieces begin that may go on.
Step = tuple[float, str, list[int]]
START: Step = (0.0, "", [])
# Text is cut in front of spaces and around line feeds, and new words between a
# Latin letter and one of these signs, provided that no piece reaches over such a cut.
SIGNS = ".,!?;:#$%&*|"
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
PARTS = re.compile(f"(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[{SIGNS}])")


@dataclass
class PieceModel:
    """Pieces of a SentencePiece model: ids and scores of those that text can contain."""

    ids: dict[str, int]
    scores: dict[str, float]
    spelled: list[bytes]
    byte_ids: list[int] | None
    unknown_id: int
    merges: bool
    longest: int = field(init=False)
    words_apart: bool = field(init=False)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.ids), default=1)
        self.words_apart = all(WORDS.findall(x) == [x] and not PARTS.search(x) for x in self.ids)

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a model file. Its normaliser must be the identity with a leading space."""
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as source:
            proto.ParseFromString(source.read())
        rules = proto.normalizer_spec
        if rules.name != "identity" or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models with identity normalisation and a leading space are supported")
        model, spelled = SentencePieceProcessor(model_file=path), []
        size = model.vocab_size()
        text = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        bytes_ = [i for i in range(size) if model.is_byte(i)]
        for i in range(size):
            piece = model.id_to_piece(i)
            spelled.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode())
        for i in set(range(size)) - set(text) - set(bytes_):
            spelled[i] = " ⁇ ".encode() if model.is_unknown(i) else b""
        return cls(
            {model.id_to_piece(i): i for i in text},
            {model.id_to_piece(i): model.get_score(i) for i in text},
            spelled,
            bytes_ if len(bytes_) == 256 else None,
            model.unk_id(),
            proto.trainer_spec.model_type == proto.trainer_spec.BPE,
        )


class Encoder(dict):
    """Encodes texts and remembers the ids of words and their parts.

    It lives as long as a task does. Nothing in it refers back to it, so its memory is
    free as soon as the task ends.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.pairs: dict[tuple[str, str], bool] = {}
        self.held = 0
        self.spelled = {x: np.array([i], dtype="<i4").tobytes() for x, i in model.ids.items()}
        self.beginnings = {x[:n] for x in model.scores for n in range(1, len(x) + 1)}
        self.worst = min(model.scores.values(), default=0.0) - UNKNOWN_COST

    def merged(self, text: str) -> list[str]:
        """Join neighbouring pieces, the best-scored result first, until none can be joined."""
        parts, score_of = list(text), self.model.scores.get
        while True:
            best, at = -np.inf, -1
            for k in range(len(parts) - 1):
                score = score_of(parts[k] + parts[k + 1])
                if score is not None and score > best:
                    best, at = score, k
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def stays(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay apart when their text is merged alone."""
        found = self.pairs.get((left, right))
        if found is None:
            found = self.pairs[left, right] = self.merged(left + right) == [left, right]
            self.held += ENTRY + len(left) + len(right)
        return found

    def forget(self) -> None:
        """Empty the memory of words and pairs if it is full."""
        if self.held > REMEMBERED:
            self.clear()
            self.pairs.clear()
            self.held = 0

    def step(self, text: str, end: int, steps: list[Step]) -> Step:
        """The last piece on the best path to ``end``, given those to all earlier boundaries."""
        scores, best, found = self.model.scores, None, ""
        # Lengths at which the text up to here begins a piece, longest first.
        begun = [n + 1 for n in steps[end - 1][2] if n < end and text[end - n - 1 : end] in self.beginnings]
        begun.append(1)
        for length in begun:
            piece = text[end - length : end]
            if piece not in scores and length > 1:
                continue
            before = steps[end - length]
            if self.model.merges:
                if not before[1] or self.stays(before[1], piece):
                    return 0.0, piece, begun
            elif best is None or before[0] + scores.get(piece, self.worst) > best:
                best, found = before[0] + scores.get(piece, self.worst), piece
        return best, found, begun

    def pieces(self, characters: Iterator[str]) -> Iterator[str]:
        """Split a stream of characters, committing pieces as soon as they are final."""
        text, steps, longest = "", [START], self.model.longest
        for char in characters:
            text += char
            end = len(text)
            steps.append(self.step(text, end, steps))
            if end >= 4 * longest:
                # Follow the paths of all boundaries in reach back to where they meet.
                ends = set(range(end - longest + 1, end + 1))
                while len(ends) > 1:
                    last = max(ends)
                    ends = ends - {last} | {last - len(steps[last][1])}
                if meet := ends.pop():
                    yield from self._path(steps, meet)
                    # The piece before the cut stays known, since the next one must fit it.
                    text, steps = text[meet:], steps[meet:]
        yield from self._path(steps, len(text))

    def learn(self, words: Iterable[str]) -> None:
        """Encode words of limited length. In sorted order each one reuses the paths of its prefix."""
        before, steps = "", [START]
        for word in sorted(words):
            same = len(commonprefix((before, word)))
            del steps[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                steps.append(self.step(word, end, steps))
            found = self[word] = self._bytes(self._path(steps, len(word)))
            self.held += ENTRY + len(word) + len(found)
            before = word

    def _path(self, steps: list[Step], end: int) -> list[str]:
        path = []
        while end > 0:
            path.append(steps[end][1])
            end -= len(path[-1])
        return path[::-1]

    def _bytes(self, pieces: Iterable[str]) -> bytes:
        return b"".join([self.spelled.get(x) or self._unknown(x) for x in pieces])

    def _unknown(self, piece: str) -> bytes:
        """Ids of a character that no piece has: its bytes, or the unknown id."""
        ids = [self.model.byte_ids[b] for b in piece.encode()] if self.model.byte_ids else [self.model.unknown_id]
        return np.array(ids, dtype="<i4").tobytes()

    def __missing__(self, text: str) -> bytes:
        return self._bytes(self.pieces(iter(text)))

    def look_up(self, words: list[str]) -> list[bytes]:
        """Ids of words between spaces, each with the space in front of it, four bytes each."""
        self.forget()
        words = [SPACE + x for x in words]
        parts = {x: [y for part in WORDS.findall(x) for y in PARTS.split(part)] for x in words if x not in self}
        new = set(chain.from_iterable(parts.values())).difference(self)
        self.learn(x for x in new if len(x) <= 4 * self.model.longest)
        found = {x: b"".join(map(self.__getitem__, y)) for x, y in parts.items() if len(y) > 1}
        return [found[x] if x in found else self[x] for x in words]

    def encode(self, text: str) -> bytes:
        """Ids of any text, four bytes each."""
        text = SPACE + text.replace(" ", SPACE) if text else ""
        return b"".join(map(self.__getitem__, WORDS.findall(text) if self.model.words_apart else [text] if text else []))


def encode_array(texts: pa.Array, encoder: Encoder) -> pa.Array:
    """Lists of ids. Where single spaces part all words, each different word is looked up once."""
    texts = pc.fill_null(texts, "")
    plain = encoder.model.words_apart and not pc.any(pc.match_substring_regex(texts, f"^ | $|  |{SPACE}|^$")).as_py()
    if plain:
        lists = pc.split_pattern(texts.cast(pa.large_string()), " ")
        coded, starts = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()
        found, codes = encoder.look_up(coded.dictionary.to_pylist()), coded.indices
    else:
        found = [encoder.encode(x) for x in texts.to_pylist()]
        codes, starts = pa.array(np.arange(len(found))), np.arange(len(found) + 1)
    ends = np.cumsum([0, *map(len, found)]) // 4
    words = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype="<i4"))).take(codes)
    cuts = words.offsets.to_numpy()[starts - starts[0]]
    return pa.ListArray.from_arrays(pa.array((cuts - cuts[0]).astype(np.int32)), words.flatten())


def decode_array(ids: pa.Array, spelled: pa.Array) -> pa.Array:
    """Texts of lists of ids, without the leading space that encoding adds."""
    starts = ids.offsets.to_numpy()
    spellings = pa.ListArray.from_arrays(pa.array(starts - starts[0]), spelled.take(ids.flatten()))
    joined = pc.fill_null(pc.binary_join(spellings, b""), b"")
    return pa.array([x.decode("utf-8", "replace").removeprefix(" ") for x in joined.to_pylist()], pa.string())


def _encoded(texts: pa.Array, encoder: Encoder) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Slices of ``texts`` with their ids."""
    for part in slices(pa.record_batch([texts], ["text"]), "text"):
        yield part.column(0), encode_array(part.column(0), encoder)


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each whole ``text``; all columns and rows stay.

    NULL and empty texts have no ids; repeated rows are encoded alike; a column
    named ``ids`` is replaced; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    # A vocabulary has a fixed size, a few MB, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for texts in batches:
            yield pa.concat_arrays([EMPTY, *(ids for _, ids in _encoded(texts, encoder))])

    return docs.withColumn("ids", ids_of("text"))


def decode_texts(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its column ``ids``; NULL ids give an empty text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model.spelled)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = pa.array(shared.value, pa.binary())
        for ids in batches:
            for begin in range(0, len(ids), 500):
                yield decode_array(ids.slice(begin, 500), spelled)

    return encoded.withColumn("decoded", text_of("ids"))


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``ids`` as by :func:`encode_texts` and ``restored``: whether they decode to the text.

    Both ways are gone in one step, so each core needs one Python process and no
    decoded text leaves it. NULL counts as empty.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<ids: array<int>, restored: boolean>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, spelled = Encoder(shared.value), pa.array(shared.value.spelled, pa.binary())
        for texts in batches:
            found, same = [EMPTY], [pa.array([], pa.bool_())]
            for part, ids in _encoded(texts, encoder):
                found.append(ids)
                for begin in range(0, len(ids), 500):
                    same.append(pc.equal(decode_array(ids.slice(begin, 500), spelled), pc.fill_null(part.slice(begin, 500), "")))
            yield pa.StructArray.from_arrays([pa.concat_arrays(found), pa.concat_arrays(same)], ["ids", "restored"])

    return docs.withColumn("_pieces", both("text")).withColumns({"ids": F.col("_pieces.ids"), "restored": F.col("_pieces.restored")}).drop("_pieces")
