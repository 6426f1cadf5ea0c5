"""Tokenising texts piece by piece, remembering the ids of pieces already seen.

A byte-level BPE tokenizer never merges across the matches of its split pattern. Such a match
never runs from a visible character into white space, from a letter into a full stop, or from
a line end into a visible character. Texts can therefore be cut at these places, and equal
pieces have equal ids. Natural text repeats its pieces, so each task asks the tokenizer library
for new pieces only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from genoflux.llm.text_arrays import binary_array, ragged_take

REMEMBERED_PIECES = 300_000


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at each non-empty row, at a lone space between visible characters,
    after a lone line end between them, and at a punctuation mark after a letter or digit.

    Characters that could be white space outside ASCII (lead bytes C2 and E0 upwards) never
    count as visible, so a run of white space always stays within one piece.
    """
    cut = np.zeros(len(data), bool)
    if len(data) > 2:
        graphic = (data > 32) & (data < 127)
        two_byte = (data >= 0xC3) & (data <= 0xDF)
        visible_end = graphic.copy()
        visible_end[1:] |= two_byte[:-1]
        visible_start = graphic | two_byte
        cut[1:-1] = (data[1:-1] == 32) & visible_end[:-2] & visible_start[2:]
        cut[2:] |= (data[1:-1] == 10) & visible_end[:-2] & visible_start[2:]
        table = np.zeros((2, 256), bool)
        table[0, list(b".,;:!?")] = True
        table[1, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
        alphanumeric = table[1][data]
        # Two-byte characters with lead C3 are letters, but for the signs C3 97 and C3 B7.
        alphanumeric[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:] |= table[0][data[1:]] & alphanumeric[:-1]
        last = offsets[1:] - 1
        cut[last[last >= 0]] = False
    filled = np.flatnonzero(np.diff(offsets))
    cut[offsets[filled]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Token ids of whole texts from a function that encodes a list of pieces (bytes)."""

    def __init__(self, encode: Callable[[list[bytes]], list], remembered: int = REMEMBERED_PIECES):
        self.encode, self.remembered = encode, remembered
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        found = self.encode(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, *(np.asarray(x, np.uint32) for x in found)))
        self.slots.update(zip(pieces, range(len(self.slots), len(self.slots) + len(pieces))))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in one array, and the offset of each row's ids in it."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = piece_starts(data, offsets)
        coded = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.slots) > self.remembered:
            self._forget()
        new = [p for p in distinct if p not in self.slots]
        if new:
            self._learn(new)
        slots = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        lengths = self.lengths[slots]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return ragged_take(self.ids, self.starts[slots], lengths), ends[np.searchsorted(starts, offsets)]
