"""Parse archived HTTP responses and extract text and links from their HTML."""

import codecs
import re
import zlib
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from coterie.llm.warc import HeaderFields, parse_fields

# Every alternative can also end at the end of input, so malformed markup is never rescanned. Self-closing
# elements, as in XHTML and SVG, do not hide the content that follows them.
_ATTRIBUTES_FRAGMENT = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|template|title) (?![^\s/>]) {_ATTRIBUTES_FRAGMENT} (?<!/) >? (.*?) (?:</\1\s*>|\Z)
            | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES_FRAGMENT}) >?
            | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(
    rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r?(?:\n|\Z)"
)
_CHUNK_END_PATTERN = re.compile(rb"\r?(?:\n|\Z)")
_TRAILERS_PATTERN = re.compile(rb"(?:[\w-]+:[^\n]*\n)*\s*")

# HTML elements whose opening and closing tags start a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)


class ResponseBody(NamedTuple):
    """The decoded ``text`` of a response, and whether its chunked and compressed streams were complete."""

    text: str
    is_whole: bool


@dataclass
class Response:
    """An HTTP response. ``payload`` is the raw, undecoded body."""

    status_line: str
    fields: HeaderFields
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        """Parse a record block. Without a leading status line, the entire block is treated as the payload."""
        if not block.startswith(b"HTTP/"):
            return cls("", [], block)
        header, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        return cls(*parse_fields(header.decode("latin-1")), b"".join(payload))

    def value(self, name: str) -> str:
        """Return a header's first value in lowercase, or an empty string if absent. ``name`` must be lowercase."""
        return next(
            (value.lower() for key, value in self.fields if key.lower() == name), ""
        )

    def body(self, max_bytes: int | None = None) -> ResponseBody:
        """Decode the body using its declared charset, falling back to UTF-8.

        Raises ``ValueError`` if the content encoding cannot be decoded or the decompressed size exceeds ``max_bytes``.
        """
        is_chunked = "chunked" in self.value("transfer-encoding")
        data, chunks_complete = (
            _decode_chunked(self.payload) if is_chunked else (self.payload, True)
        )
        data, members_complete = _decompress_body(
            data, self.value("content-encoding"), max_bytes
        )
        return ResponseBody(
            _decode_body(data, self.value("content-type")),
            chunks_complete and members_complete,
        )


def _decode_body(body: bytes, content_type: str) -> str:
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    try:
        return body.decode(_detect_charset(content_type, body), "replace").removeprefix(
            "\ufeff"
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def _detect_charset(content_type: str, body: bytes) -> str:
    """Detect the charset from the Content-Type header, or else the page, following browser conventions."""
    header_match = _CHARSET_PATTERN.search(content_type.encode())
    match = header_match or _CHARSET_PATTERN.search(body, 0, 1024)
    charset = codecs.lookup(match[1].decode()).name if match else "utf-8"
    # If the in-page declaration was readable as ASCII, the page cannot really be UTF-16 or UTF-32.
    if not header_match and charset.startswith(("utf-16", "utf-32")):
        return "utf-8"
    return "cp1252" if charset in ("ascii", "iso8859-1") else charset


def _decode_chunked(payload: bytes) -> tuple[bytes, bool]:
    """Decode chunked transfer encoding, returning the body and whether it is complete.

    Some crawlers dechunk the body but keep the header. The payload is therefore returned unchanged unless it
    has a complete first chunk and valid chunk framing throughout.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(payload, position):
        stop = size_match.end() + int(size_match[1], 16)
        if stop >= len(payload) and not chunks:
            break
        chunks.append(payload[size_match.end() : stop])
        if stop == size_match.end():
            return (
                b"".join(chunks)
                if _TRAILERS_PATTERN.fullmatch(payload, stop)
                else payload
            ), True
        if not (
            end_match := _CHUNK_END_PATTERN.match(payload, min(stop, len(payload)))
        ):
            break
        if (position := end_match.end()) == len(payload):
            return b"".join(chunks), False
    return payload, True


def _decompress_body(
    body: bytes, encoding: str, max_bytes: int | None
) -> tuple[bytes, bool]:
    """Decompress all members of a body. Return the data and a flag that is false if it was truncated or corrupt."""
    if encoding in ("", "identity") or not body:
        return body, True
    # Try a gzip or zlib header first, then fall back to raw deflate.
    for wbits in (
        (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS)
        if encoding in ("gzip", "x-gzip", "deflate")
        else ()
    ):
        output = bytearray()
        remaining = body
        is_complete = True
        while remaining.strip(b"\0\r\n") and is_complete:
            decompressor = zlib.decompressobj(wbits)
            try:
                output += decompressor.decompress(
                    remaining, 0 if max_bytes is None else max_bytes + 1 - len(output)
                )
            except zlib.error:
                is_complete = False
            if max_bytes is not None and len(output) > max_bytes:
                raise ValueError(f"body unpacks to more than {max_bytes} bytes")
            remaining = decompressor.unused_data
            is_complete = is_complete and decompressor.eof
        if output or is_complete:
            return bytes(output), is_complete
    raise ValueError(f"undecodable content coding: {encoding}")


@dataclass
class Page:
    """Content extracted from an HTML page: visible ``text`` (one line per block), title, meta tags and links."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)

    @classmethod
    def parse(cls, html: str) -> "Page":
        """Parse any string as HTML in a single pass, without building a DOM tree."""
        page, parts = cls(), _MARKUP_PATTERN.split(html)
        lines = [[parts[0]]]
        for hidden_tag, content, tag, raw_attributes, text in zip(
            *(parts[i::5] for i in range(1, 6))
        ):
            tag_name = tag.lower() if tag else ""
            if tag_name.lstrip("/") in _BLOCK_TAGS:
                lines.append([])
            elif tag_name == "meta":
                page.metas.append(_parse_attributes(raw_attributes))
            elif tag_name in ("a", "area", "link", "img", "iframe"):
                attributes = _parse_attributes(raw_attributes)
                if url := attributes.get("href") or attributes.get("src"):
                    page.links.append({"element": tag_name, "url": url})
            elif hidden_tag and hidden_tag.lower() == "title" and page.title is None:
                page.title = _normalize_text(content)
            if text:
                lines[-1].append(text)
        page.text = "\n".join(
            filter(None, (_normalize_text("".join(line)) for line in lines if line))
        )
        return page


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(values))
        for name, *values in _ATTRIBUTE_PATTERN.findall(text)
    }
