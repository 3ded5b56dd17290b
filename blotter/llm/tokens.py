"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

ID_TYPE = np.dtype("<u4")

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Larger batches contain more repeated words, so they benefit more from word deduplication.
BATCH_BYTES = 16 * 2**20

_CHUNK_BYTES = 2**18
_WORDS_PER_CHUNK = 512

# Use the system pool: Arrow's default allocator retains freed memory, and workers outlive tasks.
_MEMORY_POOL = pa.system_memory_pool()


def read_tokenizer(path: str | os.PathLike | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level BPE in `TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")


class TextEncoder:
    """Encodes texts without adding special tokens.

    Each distinct word is encoded only once, provided that this produces the same ids. With
    `specials_as_text`, special token strings in the input are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _splits_at_words(tokenizer)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the ids of each text in a binary array of valid UTF-8, as raw `ID_TYPE` bytes."""
        if not self._by_word:
            yield from (self._ids([text.as_py().decode()]).tobytes() for text in texts)
            return
        _, offsets, data = texts.buffers()
        offset_type = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
        text_offsets = np.frombuffer(offsets, offset_type)[texts.offset :][
            : len(texts) + 1
        ]
        word_offsets = _find_word_boundaries(
            np.frombuffer(data, np.uint8), text_offsets
        )
        words = pc.dictionary_encode(
            _to_binary_array(data, word_offsets), memory_pool=_MEMORY_POOL
        )
        word_ranges = itertools.pairwise(
            word_offsets.searchsorted(text_offsets.astype(np.int32))
        )
        del word_offsets
        ids_by_word = self._ids_per_word(words.dictionary.view(pa.string()))
        for start, end in word_ranges:
            ids = pc.take(
                ids_by_word, words.indices[start:end], memory_pool=_MEMORY_POOL
            )
            yield ids.buffers()[2][: ids.total_values_length].to_pybytes()

    def _ids_per_word(self, words: pa.Array) -> pa.Array:
        """Encode words in bulk, using their byte lengths to find where each word's ids end."""
        packed = bytearray()
        offsets = np.zeros(len(words) + 1, np.int32)
        lengths = pc.binary_length(words, memory_pool=_MEMORY_POOL).to_numpy()
        for start in range(0, len(words), _WORDS_PER_CHUNK):
            chunk = slice(start, start + _WORDS_PER_CHUNK)
            ids = self._ids(words[chunk].tolist())
            ends = (
                self._token_bytes[ids].cumsum().searchsorted(lengths[chunk].cumsum())
                + 1
            )
            offsets[1:][chunk] = len(packed) + ends * ID_TYPE.itemsize
            packed += ids.tobytes()
        return _to_binary_array(packed, offsets)

    def _ids(self, segments: list[str]) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [segments], True, add_special_tokens=False
        )
        return np.array(encoded.ids, ID_TYPE)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus offsets at which a byte-level pre-tokenizer always splits.

    A split is guaranteed before a space or line feed that follows a visible one- or two-byte
    character, and before a period or comma that follows a letter from a to z.
    """
    boundaries, end = [], int(text_offsets[-1])
    for start in range(text_offsets[0], end, _CHUNK_BYTES):
        chunk = data[start : min(start + _CHUNK_BYTES, end)]
        lead_byte = chunk[:-2]
        prev_byte = chunk[1:-1]
        curr_byte = chunk[2:]
        is_boundary = np.zeros(len(chunk), bool)
        is_boundary[2:] = (prev_byte > ord(" ")) & (prev_byte <= ord("~")) | (
            lead_byte > 0xC2
        )
        is_boundary[2:] &= (curr_byte == ord(" ")) | (curr_byte == ord("\n"))
        is_punctuation = (curr_byte == ord(".")) | (curr_byte == ord(","))
        is_boundary[2:] |= (
            is_punctuation & (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
        )
        texts_in_chunk = slice(*text_offsets.searchsorted([start, start + len(chunk)]))
        is_boundary[text_offsets[texts_in_chunk] - start] = True
        boundaries.append(np.flatnonzero(is_boundary).astype(np.int32) + start)
    return np.concatenate([*boundaries, [end]], dtype=np.int32)


def _to_binary_array(data: pa.Buffer | bytearray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch("(?:(?![.,])[!-~])+", token.content) for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )
