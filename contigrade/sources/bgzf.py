"""Blocked gzip (BGZF), the splittable gzip format defined by the SAM specification.

A file is a series of gzip members of at most 64 KB, each recording its own size, and is readable by any gzip tool.
A reader starting mid-file locates the next block using the ``.gzi`` index or by scanning for its header.
"""

import struct
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Maximum uncompressed and compressed block sizes, in bytes.
BLOCK_TEXT_BYTES = 0xFF00
BLOCK_BYTES = 0x10000
# Block header: a gzip member prefix with the extra-field flag set, six variable bytes, and the extra field's header.
MEMBER_START = bytes.fromhex("1f 8b 08 04")
SIZE_FIELD = bytes.fromhex("06 00 42 43 02 00")
HEADER = MEMBER_START + bytes.fromhex("00 00 00 00 00 ff") + SIZE_FIELD
# Empty block used as the EOF marker.
END_BLOCK = HEADER + bytes.fromhex("1b 00 03 00 00 00 00 00 00 00 00 00")


class CorruptGzipError(Exception):
    """Raised when a file is readable but contains invalid or truncated gzip data."""


def write_blocks(texts: Iterable[bytes], stream: pa.NativeFile, level: int) -> bytes:
    """Write ``texts`` as BGZF blocks plus an EOF marker, or nothing for empty input. Outputs can be concatenated.

    Returns the compressed and uncompressed size of each block, packed for :func:`write_index`.
    """
    sizes, buffer = [], b""

    def write_block(text: bytes) -> None:
        body = zlib.compress(text, level, wbits=-15) + struct.pack(
            "<II", zlib.crc32(text), len(text)
        )
        sizes.append(
            (
                stream.write(
                    HEADER + struct.pack("<H", len(HEADER) + len(body) + 1) + body
                ),
                len(text),
            )
        )

    for text in texts:
        buffer = memoryview(b"".join([buffer, text]))
        while len(buffer) >= BLOCK_TEXT_BYTES:
            write_block(buffer[:BLOCK_TEXT_BYTES])
            buffer = buffer[BLOCK_TEXT_BYTES:]
    if buffer:
        write_block(buffer)
    if sizes:
        sizes.append((stream.write(END_BLOCK), 0))
    return np.array(sizes, "<u8").tobytes()


def index_entries(block_sizes: Iterable[bytes]) -> np.ndarray:
    """Return the compressed and uncompressed offsets of every block except the first and the final EOF marker."""
    return (
        np.frombuffer(b"".join(block_sizes), "<u8")
        .reshape(-1, 2)
        .cumsum(axis=0, dtype="<u8")[:-2]
    )


def write_index(entries: np.ndarray, stream: pa.NativeFile) -> None:
    """Write a ``.gzi`` file: the entry count followed by the entries from :func:`index_entries`."""
    stream.write(struct.pack("<Q", len(entries)) + entries.tobytes())


def _block_size(data: bytes, start: int = 0) -> int | None:
    """Return the block size from the header at ``start``, or None if there is no valid header."""
    header = data[start : start + len(HEADER) + 2]
    if (
        len(header) == len(HEADER) + 2
        and header.startswith(MEMBER_START)
        and header[:-2].endswith(SIZE_FIELD)
    ):
        return int.from_bytes(header[-2:], "little") + 1
    return None


def is_block_start(file: pa.NativeFile, offset: int) -> bool:
    return (
        offset < file.size()
        and _block_size(file.read_at(len(HEADER) + 2, offset)) is not None
    )


def find_block_start_in_index(index: pa.NativeFile, start: int) -> int | None:
    """Return the first block offset at or after ``start`` in a ``.gzi`` index, or None if there is none."""

    def read_offset(entry: int) -> int:
        return int.from_bytes(index.read_at(8, 8 + 16 * entry), "little")

    entries = range((index.size() - 8) // 16)
    entry = bisect_left(entries, start, key=read_offset)
    return read_offset(entry) if entry in entries else None


def scan_for_block_start(file: pa.NativeFile, start: int) -> int | None:
    """Return the offset of the first header at or after ``start`` whose block ends at another header or at EOF.

    Crafted data can cause a false positive, so the result is valid only if the preceding blocks end at that offset.
    """
    data = file.read_at(2 * BLOCK_BYTES + len(END_BLOCK), start)
    pos = -1
    while 0 <= (pos := data.find(MEMBER_START, pos + 1)) < BLOCK_BYTES:
        size = _block_size(data, pos)
        if size and (
            _block_size(data, pos + size) or start + pos + size == file.size()
        ):
            return start + pos
    return None


class GzipMemberReader:
    """Iterate over the decompressed data of gzip members, BGZF or plain, that begin in ``[start, limit)``.

    Every member's checksum is verified. After iteration, ``position`` is the offset of the next member.
    """

    def __init__(self, file: pa.NativeFile, start: int, limit: int, buffer_bytes: int):
        self.file = file
        self.position = start
        self.limit = limit
        self.buffer_bytes = buffer_bytes
        self._read_ahead = memoryview(b"")

    def _ahead(self) -> memoryview:
        self._read_ahead = self._read_ahead or memoryview(
            self.file.read_at(self.buffer_bytes, self.position)
        )
        return self._read_ahead[:BLOCK_BYTES]

    def _advance(self, count: int) -> None:
        self._read_ahead, self.position = (
            self._read_ahead[count:],
            self.position + count,
        )

    def __iter__(self) -> Iterator[bytes]:
        while self.position < self.limit:
            decoder = zlib.decompressobj(wbits=31)
            member_start = self.position
            has_text = False
            while not decoder.eof:
                data = self._ahead()
                try:
                    text = decoder.decompress(data, self.buffer_bytes)
                except zlib.error as error:
                    raise CorruptGzipError(str(error)) from error
                if not (data or text or decoder.eof):
                    raise CorruptGzipError("it is cut off")
                self._advance(
                    len(data)
                    - len(
                        decoder.unused_data if decoder.eof else decoder.unconsumed_tail
                    )
                )
                has_text |= bool(text)
                yield text

            if (
                has_text
                and self.position == self.file.size()
                and is_block_start(self.file, member_start)
            ):
                raise CorruptGzipError("it is cut off after a block")
            # Gzip allows zero padding after a member.
            while (data := self._ahead()) and data[0] == 0:
                self._advance(len(data) - len(bytes(data).lstrip(b"\0")))
