"""Reading parts of a file from inside a task, through Arrow's file systems."""

from __future__ import annotations

import io
import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_READ_BUFFER_BYTES = 2**20


class StorageError(Exception):
    """A file couldn't be read. That says nothing about its content, so a task should try again."""


def open_file(path: str) -> io.BufferedReader:
    """A seekable file that fetches only the ranges that are read. `path` is as Hadoop lists it."""
    return io.BufferedReader(_RangeReader(path), _READ_BUFFER_BYTES)


def is_reachable(path: str) -> bool:
    """Whether Arrow knows this file's file system and may read there."""
    try:
        with open_file(path):
            return True
    except StorageError:
        return False


class _RangeReader(io.RawIOBase):
    def __init__(self, path: str) -> None:
        self._file, self._position = None, 0
        try:
            system, name = FileSystem.from_uri(
                quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
            )
            self._file = system.open_input_file(name)
            self._size = self._file.size()
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"{path}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if (wanted := min(len(buffer), self._size - self._position)) <= 0:
            return 0
        try:
            content = self._file.read_at(wanted, self._position)
        except (OSError, pa.ArrowException) as error:
            raise StorageError(str(error)) from error
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()
