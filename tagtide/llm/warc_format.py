"""The WARC 1.1 record format (ISO 28500) and its Zstandard container, for one archive at a time.

An archive may start with a skippable frame containing a raw or compressed dictionary. Each record is stored in its own
frame, so a corrupt record does not affect the others. Other skippable frames are ignored.
"""

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# The magic numbers of a Zstandard frame, of the dictionary frame, and of all sixteen skippable frame types.
FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and ``payload`` is the block without any ``http_head``."""

    headers: dict[str, str]
    http_head: str | None
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting headers set to None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return head.encode() + BLANK_LINE + block + BLANK_LINE


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read_records(
    file: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, Record | str]]:
    """Yield each frame's offset with its record or an error message. After an error, resume at the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    while magic_bytes := file.read(4):
        offset = file.tell() - len(magic_bytes)
        magic = int.from_bytes(magic_bytes, "little")
        frame_end = None
        try:
            if magic in SKIPPABLE_MAGICS:
                content = _read(
                    file, int.from_bytes(_read(file, 4), "little"), max_record_bytes
                )
                if magic == DICTIONARY_MAGIC and offset == 0:
                    decompressor = _create_decompressor(content, max_record_bytes)
            elif magic == FRAME_MAGIC:
                frame, frame_end = (
                    _read_frame(file, magic_bytes, max_record_bytes),
                    file.tell(),
                )
                yield offset, parse_record(
                    _decompress_frame(decompressor, frame, max_record_bytes)
                )
            else:
                raise CorruptRecordError("not a Zstandard frame")
        except (CorruptRecordError, zstandard.ZstdError) as error:
            yield offset, str(error)
            file.seek(
                frame_end
                if frame_end and isinstance(error, CorruptRecordError)
                else _find_next_frame(file, offset + 1)
            )


def parse_record(data: bytes) -> Record:
    """Parse a single record, validating its version, mandatory headers, length and digests."""
    head, _, rest = data.partition(BLANK_LINE)
    version, *lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if version not in VERSIONS:
        raise CorruptRecordError("unknown version line")
    headers: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if not (name and colon):
            raise CorruptRecordError("a header line has no name")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise CorruptRecordError(f"missing header {missing[0]}")
    block = rest.removesuffix(BLANK_LINE)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptRecordError("the block does not end where Content-Length says")

    record = Record(headers, None, block)
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
        record = Record(headers, http_head.decode("latin-1"), payload)
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", record.payload)
    return record


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError(f"wrong {name}")


def _create_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == FRAME_MAGIC:
        dictionary = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, max_bytes
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise CorruptRecordError("the record is larger than allowed")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _read_frame(file: BinaryIO, magic_bytes: bytes, max_bytes: int) -> bytes:
    """Read a whole frame without decompressing it, using its block headers to find the end (RFC 8878)."""
    header = magic_bytes + _read(file, 2)
    header += _read(file, zstandard.frame_header_size(header) - len(header))
    frame, is_last = bytearray(header), False
    while not is_last:
        frame += _read(file, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        frame += _read(
            file, 1 if is_rle_block else block_header >> 3, max_bytes - len(frame)
        )
    return bytes(
        frame + _read(file, 4 * zstandard.get_frame_parameters(header).has_checksum)
    )


def _read(file: BinaryIO, size: int, max_bytes: int = 16) -> bytes:
    if size > max_bytes:
        raise CorruptRecordError("the record is larger than allowed")
    if len(data := file.read(size)) < size:
        raise CorruptRecordError("the archive ends inside a frame")
    return data


def _find_next_frame(file: BinaryIO, start: int) -> int:
    """Return the offset of the first frame magic number at or after ``start``, or the end of the file."""
    magic_bytes = FRAME_MAGIC.to_bytes(4, "little")
    while True:
        file.seek(start)
        if magic_bytes in (data := file.read(io.DEFAULT_BUFFER_SIZE)):
            return start + data.index(magic_bytes)
        if len(data) < io.DEFAULT_BUFFER_SIZE:
            return start + len(data)
        start += len(data) - len(magic_bytes)
