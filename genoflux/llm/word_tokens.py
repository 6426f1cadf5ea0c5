"""Token ids of whole texts from a tokenizer that drops white space and lower-cases words.

Such a tokenizer splits a text into runs of letters, single digits and runs of signs, and marks
the last token of each. The ids of a word therefore don't depend on its neighbours. Each slice of
texts is cut into words, equal words are encoded once, and all plain words go to the library as
one string: the marked tokens tell where each word ends.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from genoflux.llm.text_arrays import binary_array, ragged_take

SPACE, SIGN, LETTER = 1, 2, 4


def _byte_classes() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[[32, *range(9, 14)]] = SPACE
    # An apostrophe may start a clitic such as 's, and <, | and > are part of special tokens.
    kinds[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "'<|>"]] = SIGN
    kinds[[*range(65, 91), *range(97, 123)]] = LETTER
    return kinds


BYTE_CLASSES = _byte_classes()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PLAIN = np.zeros(256, bool)
PLAIN[97:123] = True


class WordTokenizer:
    """Encodes slices of texts with the tokenizer that a tokenizers JSON (its content) describes."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(content)
        # Plain words need no clean-up and no pattern, only the merges.
        self.merges = Tokenizer(self.library.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self.library.model.end_of_word_suffix
        self.ends_word = np.zeros(self.library.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.library.get_vocab().items() if token.endswith(suffix)]] = True

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in one array, and the offset of each row's ids in it."""
        if b"<|" not in data.tobytes():  # special tokens are matched before letters are lowered
            data = LOWER[data]
        kinds = BYTE_CLASSES[data]
        solid = kinds != SPACE
        fresh = np.zeros(len(data) + 1, bool)
        fresh[offsets] = True
        fresh = fresh[:-1]
        fresh[1:] |= ~solid[:-1] | ((kinds[1:] | kinds[:-1]) == (SIGN | LETTER))
        starts = np.flatnonzero(fresh[solid])
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        # Bytes before each row once white space is gone.
        before = np.concatenate(([0], np.cumsum(solid)))[offsets]
        packed = data[solid]
        words = binary_array(packed, np.append(starts, len(packed))).dictionary_encode()
        ids, lengths = self._distinct(words.dictionary)
        slots = words.indices.to_numpy()
        begins, lengths = (np.cumsum(lengths) - lengths)[slots], lengths[slots]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return ragged_take(ids, begins, lengths), ends[np.searchsorted(starts, before)]

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        offsets = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)[:offsets[-1]]
        sizes = np.diff(offsets)
        odd = np.concatenate(([0], np.cumsum(~self._plain_bytes(data))))
        plain = odd[offsets[1:]] == odd[offsets[:-1]]
        lengths = np.zeros(len(words), np.int64)
        spaced = np.full(int(sizes[plain].sum() + plain.sum()), 32, np.uint8)
        spaces = np.cumsum(sizes[plain] + 1) - 1
        letters = np.ones(len(spaced), bool)
        letters[spaces] = False
        spaced[letters] = data[np.repeat(plain, sizes)]
        plain_ids = np.asarray(self.merges.encode_batch_fast([spaced.tobytes().decode()], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[plain_ids]) + 1
        lengths[plain] = np.diff(ends, prepend=0)
        rest = [w.decode() for w in words.filter(pa.array(~plain)).to_pylist()]
        found = [x.ids for x in self.library.encode_batch_fast(rest, add_special_tokens=False)]
        lengths[~plain] = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.zeros(int(lengths.sum()), np.uint32)
        of_plain = np.repeat(plain, lengths)
        ids[of_plain] = plain_ids
        ids[~of_plain] = np.fromiter((i for x in found for i in x), np.uint32, int(lengths[~plain].sum()))
        return ids, lengths

    @staticmethod
    def _plain_bytes(data: np.ndarray) -> np.ndarray:
        """Lower-case letters of ASCII, and those of two bytes led by C3 (but the sign C3 B7)."""
        plain = PLAIN[data]
        lead = np.flatnonzero(data[:-1] == 0xC3)
        lead = lead[(data[lead + 1] >= 0x9F) & (data[lead + 1] != 0xB7)]
        plain[lead] = plain[lead + 1] = True
        return plain
