"""Parse and compress WARC 1.1 records (ISO 28500), stored raw or as one gzip member each."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INFLATE_BYTES = 1 << 14
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


@dataclass(frozen=True, slots=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, content block and file byte range."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int

    @property
    def payload(self) -> bytes:
        """The raw message body for HTTP records, or the whole content block for other records."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress ``record`` as a standalone gzip member, so that readers can seek to it.

    The result always ends with a zero byte. A member's last byte is the high byte of its
    uncompressed size, so for records of 16 MiB or more an empty member is appended.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member


def parse_archive(content: bytes) -> Iterator[Record]:
    """Yield all records in an archive, raising ``ValueError`` if it is truncated or corrupt."""
    if not content.startswith(_GZIP_MAGIC):
        yield from _parse_plain(content)
        return
    view, offset = memoryview(content), 0
    while offset < len(content):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        position = offset
        try:
            while not decompressor.eof and position < len(content):
                chunks.append(
                    decompressor.decompress(view[position : position + _INFLATE_BYTES])
                )
                position = min(position + _INFLATE_BYTES, len(content))
        except zlib.error as error:
            raise ValueError(f"damaged gzip member at byte {offset}") from error
        if not decompressor.eof:
            raise ValueError(f"gzip member at byte {offset} is cut off")
        length = position - len(decompressor.unused_data) - offset
        for record in _parse_plain(b"".join(chunks)):
            yield Record(record.fields, record.block, offset, length)
        offset += length


def _parse_plain(content: bytes) -> Iterator[Record]:
    offset = 0
    while offset < len(content):
        header_end = content.find(_BLANK_LINE, offset)
        if header_end < 0 or not content.startswith(b"WARC/", offset):
            raise ValueError(f"no record starts at byte {offset}")
        header = _FOLDED_LINE.sub(
            " ", content[offset:header_end].decode(errors="replace")
        )
        lines = (line.partition(":") for line in header.split("\r\n")[1:])
        fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
        start = header_end + len(_BLANK_LINE)
        size = fields.get("content-length", "")
        if not size.isdecimal() or not content.startswith(
            _BLANK_LINE, start + int(size)
        ):
            raise ValueError(f"the record at byte {offset} does not end where it says")
        stop = start + int(size) + len(_BLANK_LINE)
        yield Record(fields, content[start : start + int(size)], offset, stop - offset)
        offset = stop
