"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import re
from collections.abc import Iterable, Iterator, Mapping

CRLF = b"\r\n"
BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def split_chunks(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Serialize an HTTP response, using chunked transfer encoding if the payload exceeds ``chunk_bytes``."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk_bytes:
        return b"%sContent-Length: %d\r\n\r\n%s" % (header, len(payload), payload)
    chunks = [
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in split_chunks(payload, chunk_bytes)
    ]
    return b"".join(
        [header, b"Transfer-Encoding: chunked\r\n\r\n", *chunks, b"0\r\n\r\n"]
    )


def parse_records(
    stream: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's fields, keyed by lowercase name, and its block. The block is None on a length mismatch.

    Only the current record is buffered. After a malformed record, parsing resumes at the next version line.
    """
    stream, buffer = iter(stream), bytearray()

    def read_more() -> bool:
        chunk = next(stream, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        while not (version_match := _VERSION_LINE.search(buffer)):
            del buffer[:-16]
            if not read_more():
                return
        del buffer[: version_match.start()]
        while (header_end := buffer.find(BLANK_LINE)) < 0:
            if not read_more():
                yield _parse_fields(buffer), None
                return
        fields = _parse_fields(buffer[:header_end])
        del buffer[: header_end + len(BLANK_LINE)]
        length = (
            int(raw_length)
            if (raw_length := fields.get("content-length", "")).isdecimal()
            else -1
        )
        while len(buffer) < length + len(BLANK_LINE) and read_more():
            pass
        if 0 <= length <= len(buffer) and BLANK_LINE.startswith(
            buffer[length : length + len(BLANK_LINE)]
        ):
            yield fields, bytes(buffer[:length])
            del buffer[:length]
        else:
            yield fields, None


def parse_payload(message: bytes) -> bytes | None:
    """Return the body of an HTTP message with any chunked encoding removed, or None if the message is malformed."""
    header_end = _HTTP_HEAD_END.search(message)
    if not header_end:
        return None
    position, chunks = header_end.end(), []
    if (
        not _parse_fields(message[: header_end.start()])
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return message[position:]
    while size_line := _CHUNK_LINE.match(message, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if message[end : end + len(CRLF)] != CRLF:
            return None
        chunks.append(message[size_line.end() : end])
        position = end + len(CRLF)
    return None


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\n")[
            1:
        ]
    )
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in lines
        if colon
    }
