"""Word tokenization and feature hashing of text batches for language identification."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

FEATURE_BITS = 18
NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)

_HASH_MULTIPLIER = np.uint64(
    0x9E3779B97F4A7C15
)  # 2^64 / golden ratio, for multiplicative hashing


@dataclass(frozen=True)
class Vocabulary:
    """Distinct words, stored as concatenated lowercase code points (`letters`) and `lengths`."""

    letters: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, used as its lexicon lookup key."""
        starts = self.lengths.cumsum() - self.lengths
        positions = np.arange(len(self.letters)) - starts.repeat(self.lengths)
        letter_hashes = _update_hashes(
            _update_hashes(positions.view(np.uint64), np.uint64(1)), self.letters
        )
        return np.add.reduceat(letter_hashes, starts)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, feature indices) for each n-gram, prefix and suffix length."""
        word_ids = np.arange(len(self.lengths))
        letter_word_ids = word_ids.repeat(self.lengths)
        ends = self.lengths.cumsum()
        ngram_hashes = np.zeros(len(self.letters) + 1, np.uint64)
        for n in NGRAM_LENGTHS:
            ngram_hashes = _update_hashes(ngram_hashes[:-1], self.letters[n - 1 :])
            is_within_word = (
                letter_word_ids[: len(ngram_hashes)] == letter_word_ids[n - 1 :]
            )
            yield letter_word_ids[n - 1 :][is_within_word], _feature_indices(
                ngram_hashes[is_within_word]
            )
        for seed, anchors, direction in (
            (1, ends - self.lengths, 1),
            (2, ends - 1, -1),
        ):
            affix_word_ids = word_ids
            affix_hashes = np.full(len(word_ids), seed << 32, np.uint64)
            for n in AFFIX_LENGTHS:
                is_long_enough = self.lengths[affix_word_ids] >= n
                affix_word_ids = affix_word_ids[is_long_enough]
                next_letters = self.letters[
                    anchors[affix_word_ids] + direction * (n - 1)
                ]
                affix_hashes = _update_hashes(
                    affix_hashes[is_long_enough], next_letters
                )
                yield affix_word_ids, _feature_indices(affix_hashes)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, defined as runs of letters and combining marks.

    `counts` holds the number of words in each text. For each word, `spans` holds its start and end
    code point offsets within its text, and `numbers` holds its index in `vocabulary`.
    """

    counts: np.ndarray
    spans: np.ndarray
    numbers: np.ndarray
    vocabulary: Vocabulary

    @classmethod
    def of(cls, texts: list[str]) -> TokenizedTexts:
        joined = " ".join(["", *texts, ""]).encode("utf-32-le", "replace")
        lowercased = _build_lowercase_table()[np.frombuffer(joined, "<u4")]
        is_letter = lowercased != 0
        spans = np.flatnonzero(is_letter[1:] != is_letter[:-1]).reshape(-1, 2)
        text_starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
        counts = np.diff(np.searchsorted(spans[:, 0], text_starts))

        offsets = (
            np.append(0, (spans[:, 1] - spans[:, 0]).cumsum()) * lowercased.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(lowercased[is_letter])]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(spans), buffers
        ).dictionary_encode()
        _, offsets, letters = encoded.dictionary.buffers()
        ends = (
            np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1)
            // lowercased.itemsize
        )
        vocabulary = Vocabulary(
            np.frombuffer(letters, lowercased.dtype, ends[-1]), np.diff(ends)
        )
        spans -= text_starts[:-1].repeat(counts)[:, None]
        return cls(counts, spans, encoded.indices.to_numpy(), vocabulary)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table mapping letters and marks to lowercase, and the rest to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for character in map(chr, range(len(table))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _update_hashes(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    mixed = (hashes + letters) * _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
