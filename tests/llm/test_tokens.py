"""Token operators against the public tokenizer libraries."""

import gc
import os
import random
import weakref
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm import packing, pieces
from stockflow.llm.hilbert import hilbert_keys

TEXTS = [None, "", " ", "a b", "  two  spaces ", "line\nbreak\r\n\ttab", "中文字 é é 😀", "<|endoftext|> <|ENDOFTEXT|> </s>", "it's 3.5, ok...", "word, " * 3000, "y" * 400]


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_come_back(documents, piece_file):
    model, library = pieces.PieceModel.read(piece_file), SentencePieceProcessor(model_file=piece_file)
    rows = pieces.decode_texts(pieces.encode_texts(documents(TEXTS), model), model).collect()
    for row in rows:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_streams_commit_the_same_pieces(piece_file):
    model, library = pieces.PieceModel.read(piece_file), SentencePieceProcessor(model_file=piece_file)
    encoder = pieces.Encoder(model)
    model.words_apart = False
    random.seed(1)
    for _ in range(40):
        text = "".join(random.choice(["the", "ing", " ", "er", "\n", "();", "é", "中文", "12"]) for _ in range(random.randint(1, 150)))
        assert encoder.encode(text) == np.array(library.encode(text), dtype="<i4").tobytes()


def test_unigram_paths_score_best():
    scores = {"▁": -2, "a": -3, "b": -3, "ab": -4, "ba": -3.5, "▁a": -4, "aba": -5, "bb": -5.5}
    model = pieces.PieceModel({x: k for k, x in enumerate(scores)}, scores, [b""] * len(scores), None, 99, False)
    encoder = pieces.Encoder(model)
    random.seed(2)
    for _ in range(100):
        text = "".join(random.choice("ab▁") for _ in range(random.randint(1, 90)))
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[k] + scores.get(text[k:end], -1e9) for k in range(end)))
        found = list(encoder.pieces(iter(text)))
        assert "".join(found) == text and sum(scores[x] for x in found) == pytest.approx(best[-1])


def test_curve_visits_neighbours():
    grid = np.stack([x.ravel() for x in np.meshgrid(*[np.arange(8)] * 3)])
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(grid[:, np.argsort(keys)])).sum(axis=0)) == {1}


def test_packed_pieces_hold_every_token_once(documents):
    docs = documents(TEXTS)
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, length=256).collect():
        rows[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for k, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        parts = sorted(rows[k + 1], key=lambda r: r.start)
        assert b"".join(r.ids for r in parts) == ids.tobytes()
        assert [r.start for r in parts] == list(np.cumsum([0, *(r.length for r in parts)])[:-1])
        assert {r.doc_tokens for r in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        ends = np.cumsum([0, *(r.length for r in parts)])
        assert [r.offset for r in parts] == list(ends[:-1])
        assert ends[-1] <= 256 and ends[-1].bit_count() == 1
    assert packing.pack_documents(docs.limit(0)).isEmpty()


def test_ids_of_slices_equal_whole_texts():
    definition = open(packing.default_tokenizer(), encoding="utf-8").read()
    texts, known = pa.array(["Some WORDS, here. Ünder İstanbul's!", "a.b c?! d"]), packing.WordIds(definition, "<u2")
    _, ids = packing.encode_slice(texts, known, np.ones((49408, packing.DIMENSIONS), np.float32), 2)
    library = Tokenizer.from_str(definition)
    for text, found in zip(texts.to_pylist(), ids.to_pylist(), strict=True):
        assert np.frombuffer(found, "<u2").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]


def test_texts_come_back_in_one_step(documents, piece_file):
    model, library = pieces.PieceModel.read(piece_file), SentencePieceProcessor(model_file=piece_file)
    docs = documents([*TEXTS, "⁇"]).withColumn("ids", F.lit("replaced"))
    for row in pieces.encode_and_verify(docs, model).collect():
        assert row.ids == library.encode(row.text or "") and row.restored
    assert pieces.encode_and_verify(docs.limit(0), model).isEmpty()


def test_an_encoder_forgets_and_leaves_nothing_behind(piece_file, monkeypatch):
    encoder = pieces.Encoder(pieces.PieceModel.read(piece_file))
    texts = pa.array(["some words to look up", "other words, never seen before"])
    first = pieces.encode_array(texts, encoder)
    monkeypatch.setattr(pieces, "REMEMBERED", 100)
    assert pieces.encode_array(texts, encoder) == first
    encoder.forget()
    assert not encoder and not encoder.pairs
    gone = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert gone() is None
    finally:
        gc.enable()
