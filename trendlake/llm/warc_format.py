"""Read and write individual WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_READ_BYTES = 4096
_SKIP_CHUNK_BYTES = 1 << 20

# A gzip header with one extra field, 'sl', holding the member's compressed and uncompressed sizes.
# Readers that support the field can seek past a record; all others ignore it.
_SIZED_HEADER = struct.Struct("<3sBIBBH2sHII")
_HAS_EXTRA_FIELD, _UNKNOWN_SYSTEM = 4, 255

_CONTROL_CHARACTERS = {code: quote(chr(code)) for code in [*range(32), 127]}


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is truncated or malformed."""


class WarcRecord(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and `block` is None unless requested."""

    offset: int
    headers: dict[str, str]
    block: bytes | None


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a gzip member. Control characters in header values are percent-encoded."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = "".join(
        f"{name}: {value.translate(_CONTROL_CHARACTERS)}\r\n"
        for name, value in fields.items()
    )
    record = b"".join((f"WARC/1.1\r\n{lines}\r\n".encode(), block, _RECORD_END))
    compressed = zlib.compress(record, 3, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _SIZED_HEADER.size + len(compressed) + len(trailer)
    header = _SIZED_HEADER.pack(
        _GZIP_MAGIC,
        _HAS_EXTRA_FIELD,
        0,
        0,
        _UNKNOWN_SYSTEM,
        12,
        b"sl",
        8,
        size,
        len(record),
    )
    return header + compressed + trailer


class _GzipMemberReader(io.RawIOBase):
    """Stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._start = file, file.tell()
        self._pending = file.read(_READ_BYTES)
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        fields = _SIZED_HEADER.unpack_from(self._pending.ljust(_SIZED_HEADER.size))
        self._size = (
            fields[8]
            if fields[1] & _HAS_EXTRA_FIELD and fields[6:8] == (b"sl", 8)
            else None
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._pending or self._file.read(_READ_BYTES)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            self._pending = self._inflater.unconsumed_tail
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not self._inflater.eof:
                raise CorruptArchiveError("The file ends within a record")
        return 0

    def jump(self) -> bool:
        """Seek past the member without decompressing the rest. Return False if its size is unknown."""
        if self._size:
            self._file.seek(self._start + self._size - 1)
            if not self._file.read(1):
                raise CorruptArchiveError("The file ends within a record")
        return bool(self._size)

    def finish(self) -> None:
        """Seek to the first byte after the member, which must have been fully read."""
        self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, or return None at the end of the stream."""
    while (line := stream.readline(_READ_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/") or not line.endswith(b"\n"):
        raise CorruptArchiveError(f"A record begins with {line[:20]!r}")
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record has no Content-Length")
    return headers


def _read_block(stream: BinaryIO, length: int) -> bytes:
    block = stream.read(length)
    if len(block) < length:
        raise CorruptArchiveError("The file ends within a record")
    return block


def _skip_block(stream: BinaryIO, length: int) -> None:
    if stream.seekable() and length:
        stream.seek(length - 1, io.SEEK_CUR)
        length = 1
    for start in range(0, length, _SKIP_CHUNK_BYTES):
        _read_block(stream, min(_SKIP_CHUNK_BYTES, length - start))


def read_records(
    file: BinaryIO, predicate: Callable[[dict[str, str]], bool], with_blocks: bool
) -> Iterator[WarcRecord]:
    """Yield the records of a buffered file whose headers match `predicate`, skipping all other blocks."""
    while first_byte := file.peek(1)[:1]:
        offset = file.tell()
        member = _GzipMemberReader(file) if first_byte == _GZIP_MAGIC[:1] else None
        stream = io.BufferedReader(member, 1024) if member else file
        try:
            while headers := _read_headers(stream):
                length, is_match = int(headers["content-length"]), predicate(headers)
                block = (
                    _read_block(stream, length) if is_match and with_blocks else None
                )
                member_skipped = block is None and member and member.jump()
                if block is None and not member_skipped:
                    _skip_block(stream, length)
                if is_match:
                    yield WarcRecord(offset, headers, block)
                if member_skipped:
                    break
                offset = offset if member else file.tell() + len(_RECORD_END)
            else:
                if member:
                    member.finish()
        except zlib.error as error:
            raise CorruptArchiveError(str(error)) from error


def parse_http_response(block: bytes) -> tuple[int | None, bytes]:
    """Return the status code and raw, undecoded body of an HTTP message."""
    head, separator, body = block.partition(_RECORD_END)
    if not separator:
        head, _, body = block.partition(b"\n\n")
    status = head[:32].split()[1:2] if head.startswith(b"HTTP/") else []
    return (
        int(status[0])
        if status and status[0].isdigit() and len(status[0]) == 3
        else None
    ), body
