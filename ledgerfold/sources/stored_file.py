"""Byte-range reads of stored files, so that a task fetches only the parts of a workbook that it decodes."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import NativeFile

from ledgerfold.workspace import resolve_filesystem

# The overhead of one object store request is roughly the cost of fetching this many bytes.
FETCH_BYTES = 1 << 20


class StorageError(RuntimeError):
    """A storage I/O failure. Not an `OSError`, because the zip reader would mistake that for a corrupt file."""


@contextmanager
def open_stored(path: str) -> Iterator[BinaryIO]:
    """Open a qualified path for random-access reading. Small files are fetched in a single request."""
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        if file.size() <= FETCH_BYTES:
            yield io.BytesIO(file.read())
        else:
            yield io.BufferedReader(RangeReader(file), FETCH_BYTES)


class RangeReader(io.RawIOBase):
    """A reader that tracks its own position, so invalid offsets from a corrupt file never reach the storage layer."""

    def __init__(self, file: NativeFile) -> None:
        self._stored = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise ValueError(f"there is no position {position}")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._size - self._position)
        if n_bytes <= 0:
            return 0
        try:
            data = self._stored.read_at(n_bytes, self._position)
        except OSError as exc:
            raise StorageError(str(exc)) from exc
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
