"""All WARC records in this module, including the corrupt ones, are synthetic test data."""

from __future__ import annotations

import gzip
import hashlib
import json
import random
import zlib
from base64 import b32encode
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtime.llm.derivatives import build_derivatives
from airtime.llm.html_text import Page, parse_page
from airtime.llm.http_body import decode, decompress_body
from airtime.llm.warc import find_archives, header_field, read_warc, write_warc
from tests.llm.texts import LONG_TEXT, with_conflicting_columns

PAGE = (
    '<html><head><title>A &amp; B</title><script>var t="</p>";</script><style>p{}</style></head>'
    "<body><!-- <p>hidden --><h1>Héllo  <b>you</b></h1><p title='a>b'>1 < 2<br>"
    '<a class=x href="/next?a=1&amp;b=2">next</a></body></html>'
)


def digest(data: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def make_response_record(
    name: str, payload: bytes, *http_headers: str, warc: tuple[str, ...] = ()
) -> tuple:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    fields = [
        "WARC-Type: response",
        f"WARC-Record-ID: <urn:test:{name}>",
        "warc-date: 2024-03-01T00:00:00Z",
        f"WARC-Target-URI: http://example.org/{name}",
        *warc,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *fields]), block


def table(spark, records: list[tuple]):
    return spark.createDataFrame(records, "header string, block binary").coalesce(2)


def parse_header_fields(header: str) -> list[list[str]]:
    return [line.split(": ", 1) for line in header.split("\r\n")[1:]]


def collect_derived_records(spark, records: list[tuple]) -> list[tuple[dict, bytes]]:
    rows = build_derivatives(with_conflicting_columns(table(spark, records))).collect()
    return [(dict(parse_header_fields(row.header)), row.block) for row in rows]


def test_parse_page_excludes_hidden_content():
    assert parse_page(PAGE) == Page(
        "A & B", "Héllo you\n1 < 2\nnext", ["/next?a=1&b=2"]
    )
    assert parse_page("") == Page(None, "", [])
    assert parse_page("shown<script>never closed").text == "shown"


@pytest.mark.parametrize(
    "markup",
    [
        "<template-card>",
        "<script-box>",
        "<svg><style/></svg>",
        "<!-->",
        "<!--->",
        "<!-- x --!>",
        '<b onclick="if(a<b)">',
        "<img alt=it's>",
        "<template>x<template>y</template>z</template>",
        "<title>never closed<b>",
    ],
)
def test_parse_page_strips_edge_case_markup_without_losing_text(markup):
    assert parse_page(f"a {markup}b <i>c's</i>").text == "a b c's"


class VisibleTextParser(HTMLParser):
    """Reference parser that extracts visible text and links using the standard library."""

    def __init__(self, markup: str):
        super().__init__()
        self.text, self.links = "", []
        self.feed(markup)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.links += [value for name, value in attrs if (tag, name) == ("a", "href")]

    def handle_data(self, data):
        self.text += "" if self.cdata_elem else data


def test_parse_page_matches_reference_parser_on_random_pages():
    fragments = [
        *[
            "word ",
            "it's ",
            '"quoted" ',
            "1 < 2 ",
            "a > b ",
            "&amp; ",
            "&#233;",
            "<3 ",
            "\n",
        ],
        *[
            "<p>",
            "</p>",
            "<DIV\nid=x>",
            "<br/>",
            "<style-guide>",
            "</style-guide>",
            "<?xml x?>",
        ],
        *[
            '<a title="<a href=no>" href="/y?a=1&amp;b">',
            "<A HREF = /z>",
            "<abbr href=no>",
        ],
        *[
            "<img alt=it's>",
            "<b onclick='a<b && c>d'>",
            "<!-- <p> -->",
            "<!DOCTYPE html>",
        ],
        *[
            "<script>if (a<b) '</p>'</script>",
            "<STYLE>p > a {}</style>",
            "<svg><style/></svg>",
        ],
    ]
    for seed in range(500):
        markup = "".join(random.Random(seed).choices(fragments, k=25))
        page = parse_page(markup)
        expected = VisibleTextParser(markup)
        assert "".join(page.text.split()) == "".join(expected.text.split())
        assert page.links == expected.links


@pytest.mark.parametrize("coding", ["gzip", "br", "zstd"])
def test_body_over_decompression_limit_is_reported_not_truncated(spark, coding):
    codec = pa.Codec(coding.replace("br", "brotli"))
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\nContent-Encoding: {coding}\r\n\r\n"
    blocks = (
        http_header.encode() + codec.compress(b"x" * n, asbytes=True)
        for n in (999, 1000, 10**7)
    )
    rows = [("WARC/1.1\r\nWARC-Type: response", block) for block in blocks]
    derived = build_derivatives(
        spark.createDataFrame(rows, "header string, block binary"), 999
    )
    valid_metadata, text, *oversized_metadata = (
        bytes(row.block) for row in derived.collect()
    )
    assert text == b"x" * 999 and json.loads(valid_metadata)["unconverted"] is None
    reasons = [json.loads(metadata)["unconverted"] for metadata in oversized_metadata]
    assert reasons == ["the body unpacks to more than 999 bytes"] * 2


@pytest.mark.parametrize(
    "junk", ["<", "<a ", '<p "', "<!--", "<title", "<title>", " href", "'\""]
)
def test_parse_page_handles_long_malformed_markup(junk):
    assert parse_page("start <a " + junk * 200_000).text.startswith("start")


def test_parse_page_handles_long_character_references():
    assert parse_page(f"&#{'9' * 5000}; &#{'0' * 5000}65; &#66;").text == "\ufffd A B"


@pytest.mark.parametrize(
    ("codings", "pack"),
    [
        (
            "gzip",
            lambda body: gzip.compress(body[:5]) + gzip.compress(body[5:]) + b"\r\n",
        ),
        ("X-Gzip", lambda body: gzip.compress(body)[:-8]),
        ("deflate", zlib.compress),
        ("deflate", lambda body: zlib.compress(body)[2:-4]),
        ("zstd", lambda body: pa.compress(body, "zstd", asbytes=True)),
        (
            "gzip, br",
            lambda body: pa.compress(gzip.compress(body), "brotli", asbytes=True),
        ),
        (
            "identity, chunked",
            lambda body: b"%x\r\n%b\r\n0\r\n\r\n" % (len(body), body),
        ),
        ("chunked", lambda body: body),
    ],
)
def test_decompress_body_round_trips_supported_encodings(codings, pack):
    body = b"A first line that starts with a hex digit\n" + PAGE.encode()
    assert decompress_body(pack(body), codings) == body


@pytest.mark.parametrize("coding", ["gzip", "br", "zstd", "unheard-of"])
def test_decompress_body_returns_none_for_corrupt_data_or_unknown_encoding(coding):
    assert decompress_body(b"plain text", coding) is None


def test_charset_detection_matches_browser_behavior():
    for encoding in ("utf-8", "utf-16-le", "utf-16-be"):
        assert decode("\ufeffhé".encode(encoding), "text/html; charset=koi8-r") == "hé"
    assert decode("“é”".encode("cp1252"), "text/html; charset=ISO-8859-1") == "“é”"
    assert decode("é".encode(), "text/html; charset=zlib") == "é"


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    payload = PAGE.encode()
    digest_headers = (
        f"WARC-Payload-Digest: {digest(payload)}",
        "WARC-Block-Digest: sha1:WRONG",
    )
    cookies = ("Set-Cookie: a=1", "Set-Cookie: b=2")
    source = make_response_record(
        "one", payload, "Content-Type: text/html", *cookies, warc=digest_headers
    )
    (metadata, metadata_json), (conversion, text) = collect_derived_records(
        spark, [source]
    )

    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert text.decode() == "Héllo you\n1 < 2\nnext"
    for fields, block, other in (
        (metadata, metadata_json, conversion),
        (conversion, text, metadata),
    ):
        assert fields["WARC-Refers-To"] == "<urn:test:one>"
        assert (
            fields["WARC-Concurrent-To"]
            == other["WARC-Record-ID"]
            != fields["WARC-Record-ID"]
        )
        assert fields["WARC-Target-URI"] == "http://example.org/one"
        assert fields["WARC-Date"] == "2024-03-01T00:00:00Z"
        assert fields["WARC-Source-Payload-Digest"] == digest(payload)
        assert fields["WARC-Block-Digest"] == digest(block)
        assert fields["Content-Length"] == str(len(block))
    assert json.loads(metadata_json) == {
        "warc_headers": parse_header_fields(source[0]),
        "http_status": "HTTP/1.1 200 OK",
        "http_headers": [
            ["Content-Type", "text/html"],
            *(line.split(": ") for line in cookies),
        ],
        "block_digest": digest(source[1]),
        "block_digest_matches": False,
        "payload_digest": digest(payload),
        "payload_digest_matches": True,
        "payload_bytes": len(payload),
        "unconverted": None,
        "title": "A & B",
        "links": ["/next?a=1&b=2"],
    }


def test_derivatives_decompress_and_decode_payloads_and_handle_edge_cases(spark):
    duplicate = make_response_record("twice", b"again")
    records = [
        make_response_record(
            "latin",
            "é".encode("latin-1"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        make_response_record("meta", '<meta charset="cp1251">я'.encode("cp1251")),
        make_response_record(
            "unknown", b"a\xff", "Content-Type: text/plain; charset=nonsense"
        ),
        make_response_record(
            "zipped", gzip.compress(b"<p>small"), "Content-Encoding: gzip"
        ),
        make_response_record(
            "chunks",
            b"2\r\nab\r\n3;x\r\ncde\r\n0\r\n\r\n",
            "Transfer-Encoding: chunked",
        ),
        make_response_record("long", LONG_TEXT.encode()),
        make_response_record("empty", b""),
        make_response_record("image", b"\x89PNG", "Content-Type: image/png"),
        make_response_record("corrupt", b"not gzip", "Content-Encoding: gzip"),
        (make_response_record("null", b"")[0], None),
        duplicate,
        duplicate,
        (None, b"no header"),
        ("WARC/1.0\r\nWARC-Type: request", b"GET / HTTP/1.1"),
    ]
    derived = collect_derived_records(spark, records)
    assert Counter(fields["WARC-Type"] for fields, _ in derived) == {
        "metadata": 12,
        "conversion": 10,
    }
    assert derived[-2:] == derived[-4:-2]
    assert {
        fields["WARC-Target-URI"].rpartition("/")[2]: block.decode()
        for fields, block in derived
        if fields["WARC-Type"] == "conversion"
    } == {
        "latin": "é",
        "meta": "я",
        "unknown": "a\ufffd",
        "zipped": "small",
        "chunks": "abcde",
        "long": LONG_TEXT,
        "empty": "",
        "null": "",
        "twice": "again",
    }


def test_records_round_trip_through_gzipped_archives(spark, tmp_path):
    records = [
        make_response_record(str(n), b"\r\n\r\nWARC/1.0\r\n" + bytes(range(n)))
        for n in range(60)
    ]
    files = write_warc(
        table(spark, [*records, (None, b"")]), str(tmp_path), archive_bytes=3000
    )
    assert files.count() > 3 and files.agg(F.sum("records")).first()[0] == 60
    warc_df = read_warc(find_archives(spark, str(tmp_path)))
    assert read_warc(files).count() == 60
    assert sorted((row.header, row.block) for row in warc_df.collect()) == sorted(
        records
    )
    dates = warc_df.select(
        *(header_field(warc_df.header, name) for name in ("WARC-Date", "Absent"))
    )
    assert set(map(tuple, dates.collect())) == {("2024-03-01T00:00:00Z", None)}


def test_incorrect_content_length_does_not_corrupt_later_records(spark, tmp_path):
    header, block = make_response_record("one", b"payload")
    records = [
        (header, None),
        (header, block * 2),
        ("WARC/1.1\r\n", b"unsized"),
        (header, block),
    ]
    rows = read_warc(
        write_warc(table(spark, records).coalesce(1), str(tmp_path))
    ).collect()
    assert [row.block for row in rows] == [b"", block * 2, b"unsized", block]
    assert rows[-1].header == header


def test_find_archives_includes_hidden_and_special_character_paths(spark, tmp_path):
    assert find_archives(spark, str(tmp_path)).collect() == []
    names = ["a.warc", "_b.warc", ".c.warc.gz", "_late/d.WARC", "day=1/e 100%.warc"]
    for name in [*names, "notes.txt"]:
        header, block = make_response_record("one", name.encode())
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(header.encode() + b"\r\n\r\n" + block)
    rows = read_warc(find_archives(spark, str(tmp_path))).collect()
    assert sorted(row.block.decode().rpartition("\n")[2] for row in rows) == sorted(
        names
    )


def test_corrupt_archive_yields_complete_records_and_error_row(spark, tmp_path):
    header, block = make_response_record("one", b"payload")
    record = header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    contents = {
        "plain": record * 2,
        "cut": record + record[:-10],
        "junk": record + b"junk\r\n",
        "zipped-cut": gzip.compress(record) + gzip.compress(record)[:30],
        "empty": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = spark.createDataFrame(
        [[str(tmp_path / name)] for name in contents], "path string"
    )
    rows = read_warc(files).collect()
    actual = [
        (row.path.rpartition("/")[2], row.position, bool(row.error)) for row in rows
    ]
    expected_corrupt = [
        (name, pos, pos == 1)
        for name in ("cut", "junk", "zipped-cut")
        for pos in (0, 1)
    ]
    assert sorted(actual) == sorted(
        [*expected_corrupt, ("plain", 0, False), ("plain", 1, False)]
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    files = write_warc(build_derivatives(table(spark, [])), str(tmp_path))
    assert files.collect() == read_warc(files).collect() == []
