"""Token ids of whole columns, where each distinct part of the texts is encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ringload.llm.text import text_bytes

#: Distinct parts kept in a worker.
CACHED = 500_000
#: Bytes that end the search for a word's start: control bytes, the space, and first bytes of characters that may be white space.
_UNSURE = np.zeros(256, bool)
_UNSURE[:0x21] = True
_UNSURE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def opens_word(part: bytes) -> bool:
    """Whether a part starts a token of its own wherever it stands: one space, then a visible character."""
    return part[:1] == b" " and len(part) > 1 and not _UNSURE[part[1]]


class PartEncoder:
    """Encodes text columns part by part.

    Byte-level BPE tokenizers always start a token at a single space before a
    visible character, so texts can be cut there and the parts encoded apart.
    ``learn`` encodes new parts: it returns their ids end to end and the number
    of ids of each. Known parts are kept, up to a fixed number.
    """

    def __init__(self, learn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], cached: int = CACHED):
        self.learn, self.cached = learn, cached
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end, and the bounds of the rows; null texts have none."""
        data, bounds = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & ~_UNSURE[data[1:]]
        cut[bounds] = True
        edges = np.flatnonzero(cut).astype(np.int64)
        parts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.known]
        if self.known and len(self.known) + len(new) > self.cached:
            self._forget()
            new = distinct
        if new:
            ids, counts = self.learn(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, ids])
            self.first = np.r_[self.first, self.first[-1] + np.cumsum(counts)]
        part = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[parts.indices.to_numpy()]
        counts = self.first[part + 1] - self.first[part]
        total = np.r_[0, np.cumsum(counts)]
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.first[part] - total[:-1], counts)]
        return ids, total[np.searchsorted(edges, bounds)]
