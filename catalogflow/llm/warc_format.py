"""Encode and decode ``.warc.zst`` archives as specified in "Zstandard Compression for WARC Files 1.0".

An archive may start with a skippable frame containing a compression dictionary. Each record is stored in its
own frame, which allows random access by offset and keeps corruption from affecting other records.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a standard frame, the skippable dictionary frame, and any skippable frame.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")

MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"

_RUN_LENGTH_BLOCK = 1


class CorruptRecordError(ValueError):
    """Raised when a frame or the record it contains is malformed."""


class ReadPosition(NamedTuple):
    """State needed to resume reading: a frame's byte ``offset`` and the offset of the active ``dictionary``."""

    offset: int = 0
    dictionary: int = 0


class Record(NamedTuple):
    """A record at a byte ``offset``, with lower-case header names. If it is corrupt, ``problem`` holds the error."""

    offset: int
    headers: Mapping[str, str]
    payload: bytes | None
    problem: str | None = None


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, adding ``Content-Length`` and omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(("\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE))


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    """Encode a compression dictionary as the skippable frame at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def format_digest(sha1_hex: str) -> str:
    """Format a hex SHA-1 digest as a WARC header value (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_payload_sha1(headers: Mapping[str, str]) -> str | None:
    """Return the payload digest as lower-case hex, or None if the header isn't a hex or Base32 SHA-1."""
    match = re.fullmatch(
        r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))",
        headers.get("warc-payload-digest", "").lower(),
    )
    return match and (match[2] or base64.b32decode(match[1].upper()).hex())


def read_records(
    archive: BinaryIO,
    max_record_bytes: int,
    start: ReadPosition = ReadPosition(),
    end: float = math.inf,
) -> Iterator[Record]:
    """Stream the records of a seekable archive that begin at or after ``start`` and before ``end``.

    After a corrupt frame, reading resumes at the next frame.
    """
    for frame in _FrameReader(archive, max_record_bytes, start).before(end):
        try:
            yield (
                frame
                if frame.problem
                else Record(frame.offset, *_parse_record(frame.payload))
            )
        except CorruptRecordError as error:
            yield Record(frame.offset, {}, None, str(error))


def guess_frame_position(archive: BinaryIO, offset: int) -> ReadPosition:
    """Find the first likely frame at or after ``offset``. Magic bytes inside a frame can cause a false positive."""
    if not offset:
        return ReadPosition()
    _seek_frame(archive, offset)
    return ReadPosition(archive.tell())


def find_end_position(
    archive: BinaryIO, max_record_bytes: int, start: ReadPosition, end: int
) -> ReadPosition:
    """Return the position at which :func:`read_records` stops for the same arguments."""
    reader = _FrameReader(archive, max_record_bytes, start)
    for _ in reader.before(end):
        pass
    return ReadPosition(archive.tell(), reader.dictionary)


class _FrameReader:
    """Decompresses frames sequentially from a start position, tracking the active dictionary."""

    def __init__(self, archive: BinaryIO, max_bytes: int, start: ReadPosition):
        self.archive, self.limit = archive, max_bytes
        self.decoder = zstandard.ZstdDecompressor()
        self.dictionary = start.dictionary
        if start.offset:
            archive.seek(start.dictionary)
            next(self.before(start.dictionary + 1), None)
        archive.seek(start.offset)

    def before(self, end: float) -> Iterator[Record]:
        """Yield the frames that begin before ``end``, each with its full decompressed content as the payload."""
        while (offset := self.archive.tell()) < end and (magic := self.archive.read(4)):
            try:
                if magic == FRAME_MAGIC:
                    yield Record(
                        offset,
                        {},
                        _decompress_frame(self.archive, self.decoder, self.limit),
                    )
                elif magic == DICTIONARY_MAGIC:
                    self.decoder = _create_decompressor(
                        _read_skippable_frame(self.archive, self.limit), self.limit
                    )
                    self.dictionary = offset
                elif _SKIPPABLE_MAGIC.fullmatch(magic):
                    _read_skippable_frame(self.archive, self.limit)
                else:
                    raise CorruptRecordError("no Zstandard frame")
            except (CorruptRecordError, zstandard.ZstdError) as error:
                yield Record(offset, {}, None, str(error))
                _seek_frame(self.archive, offset + 1)


def _read_exactly(archive: BinaryIO, num_bytes: int) -> bytes:
    data = archive.read(num_bytes)
    if len(data) < num_bytes:
        raise CorruptRecordError("the archive ends inside a frame")
    return data


def _read_skippable_frame(archive: BinaryIO, max_bytes: int) -> bytes:
    (length,) = struct.unpack("<I", _read_exactly(archive, 4))
    if length > max_bytes:
        raise CorruptRecordError(f"a skippable frame of more than {max_bytes} bytes")
    return _read_exactly(archive, length)


def _create_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = (
            zstandard.ZstdDecompressor().stream_reader(dictionary).read(max_bytes)
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress_frame(
    archive: BinaryIO, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress the frame whose magic number was just read. The decoder validates its size and checksum."""
    header = FRAME_MAGIC + _read_exactly(archive, 1)
    header += _read_exactly(archive, zstandard.frame_header_size(header) - len(header))
    stream, is_last = decoder.decompressobj(), False
    content = bytearray(stream.decompress(header))
    while not is_last:
        block_header = _read_exactly(archive, 3)
        header_bits = int.from_bytes(block_header, "little")
        is_last = header_bits & 1
        length = 1 if header_bits >> 1 & 3 == _RUN_LENGTH_BLOCK else header_bits >> 3
        content += stream.decompress(block_header + _read_exactly(archive, length))
        if len(content) > max_bytes:
            raise CorruptRecordError(f"a record of more than {max_bytes} bytes")
    if not stream.eof:
        stream.decompress(_read_exactly(archive, 4))
    return bytes(content)


def _seek_frame(archive: BinaryIO, start: int) -> None:
    archive.seek(start)
    while len(chunk := archive.read(2**16)) >= len(FRAME_MAGIC):
        if FRAME_MAGIC in chunk:
            archive.seek(start + chunk.index(FRAME_MAGIC))
            return
        start = archive.seek(start + len(chunk) - len(FRAME_MAGIC) + 1)


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = content.partition(BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptRecordError("no WARC version line")
    if not all(":" in line for line in lines):
        raise CorruptRecordError("a header line without a colon")
    headers = {
        name.lower(): value.strip(" \t")
        for name, value in (line.split(":", 1) for line in lines)
    }
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise CorruptRecordError(f"no {missing[0]} header")
    content_length = headers["content-length"]
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or body[int(content_length) :] != BLANK_LINE
    ):
        raise CorruptRecordError("the block is not as long as content-length says")

    block = body[: int(content_length)]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    has_full_payload = headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if has_full_payload and parse_payload_sha1(headers) not in (
        None,
        hashlib.sha1(payload).hexdigest(),
    ):
        raise CorruptRecordError("the payload doesn't match its digest")
    return headers, payload
