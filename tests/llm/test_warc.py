"""Tests for WARC files and derived formats. All pages, URLs and corrupt data are synthetic."""

import gzip
import json
import random

import pytest
from coterie.llm.warc import RECORD_SCHEMA, digest, make_record, read_warc, write_warc
from coterie.llm.web_pages import Page, Response
from tests.support import make_df

HTML = """<!DOCTYPE html><title>Caf&eacute; list</title><meta name=robots content='a > b'>
<script>var t="</p>";</script><!-- <p>hidden -->
<h1>One <b>w</b>ord</h1>1 < 2<br><A HREF="/x?a=1&amp;b">é\n link</a>"""


def make_response_record(
    name: str, http_headers: str, body: bytes, payload_digest: str | None = None
) -> tuple[str, bytes]:
    fields = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", f"<urn:test:{name}>"),
        ("WARC-Target-URI", f"https://example.com/{name}"),
        ("WARC-Date", "2020-02-02T00:00:00Z"),
        ("WARC-Payload-Digest", payload_digest or digest(body)),
    ]
    return make_record(
        fields, f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    )


def serialize_records(*records: tuple[str, bytes]) -> bytes:
    return b"".join(
        header.encode() + b"\r\n" + block + b"\r\n\r\n" for header, block in records
    )


def test_parses_page_text_title_and_links():
    meta_tags = [{"name": "robots", "content": "a > b"}]
    links = [{"element": "a", "url": "/x?a=1&b"}]
    assert Page.parse(HTML) == Page(
        "One word\n1 < 2\né link", "Café list", meta_tags, links
    )
    for unclosed_markup in ("<a ", "<!--", "<script>", '<a b="'):
        assert Page.parse("kept" + unclosed_markup * 100_000).text == "kept"


@pytest.mark.parametrize(
    "name", ["title-bar", "script-loader", "style:box", "p-button", "a-link"]
)
def test_custom_elements_do_not_match_standard_tags_by_prefix(name):
    html = f'one <{name} href="/x">two</{name}> three<p>four'
    assert Page.parse(html) == Page("one two three\nfour")


@pytest.mark.parametrize(
    ("label", "encoding"),
    [("ISO-8859-1", "cp1252"), ("us-ascii", "cp1252"), ("UTF-16", "utf-8")],
)
def test_meta_charset_decoding_matches_browsers(label, encoding):
    html = f"<meta charset={label}>“café” – 5 €"
    assert Response.parse(html.encode(encoding)).body().text == html


def test_bodies_are_dechunked_decompressed_and_decoded():
    compressed = gzip.compress("é".encode("latin-1"))
    headers = (
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"
    )
    headers += b"Content-Type: text/plain;\r\n charset=ISO-8859-1\r\n\r\n"
    body = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    assert Response.parse(headers + body).body().text == "é"
    assert Response.parse(b"<meta charset=nonsense>\xff").body().text.endswith("�")


@pytest.mark.parametrize(
    ("sent", "text", "is_whole"),
    [
        ("Dear reader,\n" + "word " * 3_200, None, True),
        ("2024\nwas a year", None, True),
        ("3\nlittle pigs", None, True),
        ("0\nis a number", None, True),
        ("face", None, True),
        ("3;x=y\r\none\r\n4\r\n two\r\n0\r\nExpires: never\r\n\r\n", "one two", True),
        ("3\r\none\r\n4\r\n t", "one t", False),
        ("3\r\none\r\n", "one", False),
        ("0\r\n\r\n", "", True),
    ],
    ids=lambda value: str(value)[:12],
)
def test_dechunks_only_bodies_with_chunk_framing(sent, text, is_whole):
    body = Response("", [("Transfer-Encoding", "chunked")], sent.encode()).body()
    assert body == (sent if text is None else text, is_whole)


@pytest.mark.parametrize(
    "element", ['<script src="a.js"/>', "<svg><title/></svg>", "<style />"]
)
def test_preserves_text_after_self_closing_element(element):
    assert Page.parse(f"one {element}two<script>hidden</script>") == Page("one two")


def test_rejects_partially_written_archive(spark, tmp_path, monkeypatch):
    records = make_df(spark, [make_response_record("1", "A: b", b"one")], RECORD_SCHEMA)
    write_warc(records, str(tmp_path / "whole"))
    monkeypatch.setattr("coterie.llm.warc.locate", None)
    with pytest.raises(TypeError):
        write_warc(records, str(tmp_path / "stopped"))
    assert [marker.parent.name for marker in tmp_path.glob("*/_SUCCESS")] == ["whole"]
    with pytest.raises(ValueError, match="not finished"):
        read_warc(spark, str(tmp_path / "stopped"))
