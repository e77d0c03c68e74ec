"""Serialization and parsing of WARC 1.1 records, following the IIPC's "Zstandard Compression for WARC Files".

A file may begin with a skippable frame containing a compression dictionary. Each record is stored in its own frame.
"""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, the dictionary frame, and all skippable frames.
DATA_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 32 << 10
READ_BYTES = 8 << 10


class ArchiveError(ValueError):
    """Raised when a WARC file or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record whose frame starts at byte `offset`. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    block: bytes


def format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def check_digest(digest: str | None, data: bytes) -> None:
    """Validate `data` against a Base32 or hex SHA-1 digest. Missing digests and other algorithms are skipped."""
    algorithm, _, expected = (digest or "").partition(":")
    if algorithm.lower() == "sha1":
        actual = (
            hashlib.sha1(data).hexdigest()
            if len(expected) == 40
            else format_sha1_digest(data).removeprefix("sha1:")
        )
        if expected.lower() != actual.lower():
            raise ArchiveError("the content does not match its digest")


def serialize(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None and adding Content-Length."""
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body."""
    head, separator, body = message.partition(BLANK_LINE)
    if not separator:
        raise ArchiveError("the headers do not end")
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise ArchiveError("a header line has no name")
    return start_line, {name.lower(): value.strip() for name, _, value in fields}, body


def parse(offset: int, data: bytes) -> Record:
    """Parse `data`, validating that it contains exactly one WARC record."""
    version, headers, body = split_message(data)
    if version not in VERSIONS:
        raise ArchiveError(f"{version[:20]!r} is no known version")
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise ArchiveError(f"the headers lack {', '.join(missing)}")
    length = headers["content-length"]
    if not (
        length.isdecimal()
        and int(length) == len(body) - len(BLANK_LINE)
        and body.endswith(BLANK_LINE)
    ):
        raise ArchiveError(f"the block is not {length} bytes long")
    block = body[: int(length)]
    check_digest(headers.get("warc-block-digest"), block)
    return Record(offset, headers, block)


def train_compressor(
    samples: Sequence[bytes],
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary and return its frame and a compressor. With too few samples, fall back to no dictionary."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=256, d=8
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed
    return frame, zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_records(file: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Stream records from a file, keeping one in memory at a time. Raise `ArchiveError` on the first invalid frame."""
    stream = _PeekableStream(file)
    decompressor = zstandard.ZstdDecompressor()
    while magic_bytes := stream.peek(4):
        offset = stream.offset
        magic = int.from_bytes(magic_bytes, "little")
        try:
            if magic == DATA_MAGIC:
                yield parse(offset, stream.inflate(decompressor, max_record_bytes))
            elif magic in SKIPPABLE_MAGICS:
                _, size = struct.unpack("<II", stream.take(8))
                if size > max_record_bytes:
                    raise ArchiveError(
                        f"the frame is larger than {max_record_bytes} bytes"
                    )
                content = stream.take(size)
                if magic == DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content, max_record_bytes)
            else:
                raise ArchiveError("no frame starts here")
        except (ArchiveError, zstandard.ZstdError) as error:
            raise ArchiveError(f"at byte {offset}: {error}") from error


def _create_decompressor(
    dict_data: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dict_data[:4], "little") == DATA_MAGIC:
        dict_data = _PeekableStream(io.BytesIO(dict_data)).inflate(
            zstandard.ZstdDecompressor(), max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


class _PeekableStream:
    """A stream with a lookahead buffer, needed because a frame's end is only known after decoding it."""

    def __init__(self, file: BinaryIO) -> None:
        self.file, self.ahead, self.offset = file, b"", 0

    def peek(self, size: int) -> bytes:
        while len(self.ahead) < size and (
            chunk := self.file.read(max(size - len(self.ahead), READ_BYTES))
        ):
            self.ahead += chunk
        return self.ahead[:size]

    def take(self, size: int) -> bytes:
        data = self.peek(size)
        if len(data) < size:
            raise ArchiveError("the file ends inside a frame")
        self.ahead, self.offset = self.ahead[size:], self.offset + size
        return data

    def inflate(
        self, decompressor: zstandard.ZstdDecompressor, max_bytes: int
    ) -> bytes:
        decoder = decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            chunk = self.peek(READ_BYTES)
            if not chunk:
                raise ArchiveError("the file ends inside a frame")
            content += decoder.decompress(chunk)
            self.take(len(chunk) - len(decoder.unused_data))
            if len(content) > max_bytes:
                raise ArchiveError(f"the frame is larger than {max_bytes} bytes")
        return bytes(content)
