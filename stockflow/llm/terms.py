"""Words over an alphabet of bytes, for functions that run on Arrow batches.

Texts are handled as one run of UTF-8 bytes: A to Z become lower case, every
byte outside the alphabet becomes a space, and what is left is split there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockflow.llm.words import Words, split_words

# Text handled at once where each slice gives one row or one partial count.
LARGE_SLICE = 16 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_LETTER = (_LOWER >= 97) & (_LOWER <= 122)
_TERM = _LETTER | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
# U+00C0 to U+00FF are this byte and another one.
_LATIN = 0xC3


def in_letters(raw: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to A to Z, a to z, or U+00C0 to U+00FF."""
    latin = raw == _LATIN
    return _LETTER[raw] | latin | np.concatenate([[False], latin[:-1]])[: len(raw)]


def in_terms(raw: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to an ASCII letter or digit or to any other character beyond ASCII."""
    return _TERM[raw]


def raw_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and the last one ends. NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, places, data = texts.buffers()
    starts = np.frombuffer(places, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(starts) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def text_array(raw: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The opposite of :func:`raw_texts`."""
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw))


def split_terms(texts: pa.Array, inside: Callable[[np.ndarray], np.ndarray]) -> Words:
    """Maximal runs of the bytes that ``inside`` accepts, with A to Z in lower case."""
    raw, starts = raw_texts(texts)
    return split_words(text_array(np.where(inside(raw), _LOWER[raw], np.uint8(32)), starts))
