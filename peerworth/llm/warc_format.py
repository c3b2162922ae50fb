"""Encode and decode records of a Zstandard-compressed WARC file, following the IIPC specification.

A file may begin with a skippable frame that holds an optionally compressed dictionary. Each record is
then one frame, and other skippable frames may appear between records.
"""

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import zstandard

# Magic numbers for a compressed frame, the first of the sixteen skippable frame types, and the skippable
# frame type that holds the dictionary.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

MAX_RECORD_BYTES = 2**28
_SUPPORTED_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_SKIPPABLE_HEADER_FORMAT = "<II"
_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
_DECOMPRESS_CHUNK_BYTES = 4096


class CorruptRecordError(ValueError):
    """Raised when a frame cannot be decompressed or does not contain exactly one valid record."""


class WarcRecord(NamedTuple):
    """A record and its frame's byte range. Field names are lowercase; a corrupt record has ``error`` and no content."""

    offset: int
    length: int
    fields: dict[str, str] | None = None
    http_headers: str | None = None
    payload: bytes | None = None
    payload_digest: str | None = None
    error: str | None = None


class _ChunkReader:
    """A buffered reader over a stream of byte chunks. It reads ahead only as far as requested."""

    def __init__(self, chunks: Iterable[bytes]):
        self.offset = 0
        self._chunks = filter(None, chunks)
        self._ahead = bytearray()

    def peek(self, start: int, size: int) -> bytes:
        """Return ``size`` bytes at relative offset ``start`` without consuming them, or fewer at EOF."""
        while len(self._ahead) < start + size and (chunk := next(self._chunks, b"")):
            self._ahead += chunk
        return bytes(self._ahead[start : start + size])

    def skip(self, size: int) -> None:
        """Consume bytes that ``peek`` has already buffered."""
        del self._ahead[:size]
        self.offset += size

    def skip_to_next_frame(self) -> None:
        """Advance to the magic number of the next compressed frame, or to EOF."""
        self.skip(1)
        while (
            FRAME_MAGIC not in (chunk := self.peek(0, _DECOMPRESS_CHUNK_BYTES))
            and len(chunk) == _DECOMPRESS_CHUNK_BYTES
        ):
            self.skip(_DECOMPRESS_CHUNK_BYTES - len(FRAME_MAGIC))
        self.skip(len(chunk.partition(FRAME_MAGIC)[0]))


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGIC) -> bytes:
    """Wrap the content in a skippable frame, which decompressors ignore."""
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding the content length and block digest to its fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(f"\r\n{name}: {value}" for name, value in fields.items())
    return b"".join(
        (_SUPPORTED_VERSIONS[-1], header.encode(), _BLANK_LINE, block, _BLANK_LINE)
    )


def decode_archive(
    data: bytes | Iterable[bytes], max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[WarcRecord]:
    """Yield every record of a file, given whole or in chunks. After a corrupt frame, resume at the next one."""
    decompressor = zstandard.ZstdDecompressor()
    reader = _ChunkReader([data] if isinstance(data, bytes) else data)
    while header := reader.peek(0, _HEADER_BYTES):
        offset = reader.offset
        try:
            magic, size = struct.unpack(_SKIPPABLE_HEADER_FORMAT, header)
            if magic & ~0xF != SKIPPABLE_MAGIC:
                content = _decompress_frame(decompressor, reader, max_record_bytes)
                yield _parse_record(content, offset, reader.offset - offset)
            elif magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(_read_skippable_frame(reader, size))
            else:
                _read_skippable_frame(reader, size)
        except (CorruptRecordError, zstandard.ZstdError, struct.error) as exc:
            if reader.offset == offset:
                reader.skip_to_next_frame()
            yield WarcRecord(offset, reader.offset - offset, error=str(exc))


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = _decompress_frame(
            zstandard.ZstdDecompressor(), _ChunkReader([dictionary]), MAX_RECORD_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_skippable_frame(reader: _ChunkReader, size: int) -> bytes:
    """Return the content of the current skippable frame. The reader advances only if the frame is complete."""
    if size > MAX_RECORD_BYTES:
        raise CorruptRecordError(
            f"a skippable frame is larger than {MAX_RECORD_BYTES} bytes"
        )
    content = reader.peek(_HEADER_BYTES, size)
    if len(content) < size:
        raise CorruptRecordError("a skippable frame is cut off")
    reader.skip(_HEADER_BYTES + size)
    return content


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, reader: _ChunkReader, max_bytes: int
) -> bytes:
    """Decompress the current frame. The reader advances only if the frame is complete."""
    stream = decompressor.decompressobj()
    content = bytearray()
    bytes_read = 0
    while not stream.eof:
        chunk = reader.peek(bytes_read, _DECOMPRESS_CHUNK_BYTES)
        if not chunk:
            raise CorruptRecordError("the frame is cut off")
        content += stream.decompress(chunk)
        bytes_read += len(chunk)
        if len(content) > max_bytes:
            raise CorruptRecordError(f"the record is larger than {max_bytes} bytes")
    reader.skip(bytes_read - len(stream.unused_data))
    return bytes(content)


def _parse_record(content: bytes, offset: int, length: int) -> WarcRecord:
    header, _, rest = content.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    block = rest[: -len(_BLANK_LINE)]
    if not rest.endswith(_BLANK_LINE):
        raise CorruptRecordError("the record does not end in a blank line")
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptRecordError(
            f"Content-Length is {fields['content-length']}, but the block has {len(block)} bytes"
        )
    _verify_digest(fields, "warc-block-digest", block)

    http_headers, payload, digest = None, block, None
    if fields.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = raw_headers.decode("latin-1")
    if fields["warc-type"] != "revisit":
        digest = sha1_base32(payload)
        is_complete = not fields.keys() & {"warc-truncated", "warc-segment-number"}
        if is_complete and fields.get("warc-payload-digest") != f"sha1:{digest}":
            _verify_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(offset, length, fields, http_headers, payload, digest)


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(b"\r\n")
    )
    if version not in _SUPPORTED_VERSIONS:
        raise CorruptRecordError("the record does not begin with a known WARC version")
    fields = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon:
            raise CorruptRecordError("a header line has no field name")
        name, value = name.lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise CorruptRecordError(f"the header lacks {', '.join(missing)}")
    return fields


def _verify_digest(fields: dict[str, str], field_name: str, data: bytes) -> None:
    """Verify the data against a digest field, if the field is present and uses a supported algorithm."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError(f"{field_name} does not match")
