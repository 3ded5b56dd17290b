"""A common interface for `tokenizers` and SentencePiece models that exposes each token's bytes."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from blotter.llm.tokens import ID_TYPE, TextEncoder

# Bytes that a byte-level vocabulary maps to the code point with the same value. The remaining
# bytes are mapped, in ascending order, to code points starting at 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class ByteTokenizer(Protocol):
    """A tokenizer whose `token_bytes` binary array maps each token id to its bytes."""

    token_bytes: pa.Array

    def encode(self, prefixed_texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each UTF-8 text, which must be empty or prefixed with a space."""


@dataclass(frozen=True)
class TokenizerFile:
    """A byte-level `.json` file or SentencePiece model that can be serialized to executors."""

    content: bytes
    is_byte_level: bool

    @classmethod
    def read(cls, path: str | os.PathLike | None, default_name: str) -> TokenizerFile:
        """Read the file at `path`, defaulting to `default_name` in `TOKENIZER_DIR`."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))
        return cls(file.read_bytes(), file.suffix == ".json")

    def load(self) -> ByteTokenizer:
        return (
            _ByteLevelTokenizer(self.content.decode())
            if self.is_byte_level
            else _SentencePieceTokenizer(self.content)
        )


class _ByteLevelTokenizer:
    def __init__(self, tokenizer_json: str) -> None:
        # Each task gets a single core; Spark handles the parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._encoder = TextEncoder(tokenizer_json, specials_as_text=True)
        code_point_to_byte = dict(
            enumerate(sorted(set(range(256)).difference(_VISIBLE_BYTES)), 256)
        )
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        bytes_by_id = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            bytes_by_id[token_id] = token.translate(code_point_to_byte).encode(
                "latin-1", "replace"
            )
        self.token_bytes = pa.array(bytes_by_id, pa.large_binary())

    def encode(self, prefixed_texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(ids, ID_TYPE) for ids in self._encoder.encode(prefixed_texts)
        )


class _SentencePieceTokenizer:
    def __init__(self, model_proto: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self._added_spaces = int(self._model.normalize("a").startswith(_PIECE_SPACE))
        self.token_bytes = pa.array(
            map(self._bytes_of, range(len(self._model))), pa.large_binary()
        )

    def encode(self, prefixed_texts: pa.Array) -> Iterator[np.ndarray]:
        for text in prefixed_texts:
            yield np.array(
                self._model.encode(text.as_py()[self._added_spaces :]), ID_TYPE
            )

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_PIECE_SPACE, " ").encode()
