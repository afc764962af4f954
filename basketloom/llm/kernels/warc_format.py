"""Encode WARC 1.1 records (ISO 28500) as gzip members, and read them starting from any byte offset in a file."""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_LONGEST_STORED_BLOCK = 65_535
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13


class Record(NamedTuple):
    """A WARC record with lowercase header names and the byte range of its gzip member in the file."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, without the HTTP headers if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(headers: dict[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting headers whose value is None."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_FORMAT
    )


class Archive:
    """A reader for an open ``.warc.gz`` file with one record per gzip member."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in the byte range ``[start, end)``. The last one may extend past ``end``."""
        offset = (
            next(filter(self._starts_chain, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end and (record := self._record(offset)):
            yield record
            offset = record.end
        # The next split would silently skip corruption at this offset, so this split must report it.
        if offset < end or not self._starts_chain(offset):
            raise ValueError(f"{self._name} is damaged at or soon after byte {offset}")

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _INFLATE_BYTES):
            data = self._read(
                offset, min(_INFLATE_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            match_pos = -1
            while (match_pos := data.find(_GZIP_MAGIC, match_pos + 1)) >= 0:
                yield offset + match_pos

    def _starts_chain(self, start: int) -> bool:
        """Return whether a chain of consecutive valid records begins at ``start``.

        A payload may itself be an archive, which deflate stores verbatim. Its members look valid, but their chain
        breaks where the stored block ends, so a chain must exceed the maximum stored block size or reach EOF.
        """
        offset = start
        while offset < self._size and offset - start <= _LONGEST_STORED_BLOCK:
            if not (record := self._record(offset)):
                return False
            offset = record.end
        return True

    def _record(self, start: int) -> Record | None:
        """Parse the record at ``start``, or return None if its gzip member, checksum or headers are invalid."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            data = self._read(offset, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
            offset += len(data)
        header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
        fields = (
            line.partition(":")
            for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
        )
        headers = {name.lower(): value.strip() for name, _, value in fields}
        if not body.endswith(_BLANK_LINE) or headers.get("content-length") != str(
            len(body) - len(_BLANK_LINE)
        ):
            return None
        return Record(
            start,
            offset - len(decompressor.unused_data),
            headers,
            body[: -len(_BLANK_LINE)],
        )

    def _read(self, start: int, n: int) -> bytes:
        if start < self._buffer_start or min(
            start + n, self._size
        ) > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, start),
                start,
            )
        return self._buffer[start - self._buffer_start : start - self._buffer_start + n]
