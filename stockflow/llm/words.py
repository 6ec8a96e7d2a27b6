"""Columnar word splitting for functions that run on Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are split by Arrow kernels and words are
coded as integers, so later steps work on numbers; only the distinct words of a
slice are ever handled as strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, which bounds memory
# and keeps the working set near the processor's caches.
SLICE_BYTES = 4 << 20


@dataclass
class Words:
    """Words of several texts: text ``i`` has ``codes[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most`` bytes of ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = np.cumsum(sizes), 0
    while begin < batch.num_rows:
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + most, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into coded words; ``lower`` lower-cases A to Z first. NULL has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not filled.all():
        before = np.concatenate([[0], np.cumsum(filled)])
        flat, starts = flat.filter(pa.array(filled)), before[starts]
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return Words(starts, codes, coded.dictionary)


def sum_by_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum one value per word over each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[words.starts[1:]] - total[words.starts[:-1]]
