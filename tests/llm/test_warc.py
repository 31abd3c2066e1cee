"""Tests for WARC processing. All records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import time

import pytest
from pyspark.errors import PythonException

from hirefunnel.llm import warc
from hirefunnel.llm.derivatives import build_derivatives, derive
from hirefunnel.llm.html_text import parse_page
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_tuples

SAMPLE_HTML = """<!DOCTYPE html><html><head><meta name="robots" content='a>b'><title>Caf&eacute;  menu</title>
<style>p{margin:0}</style><script src=/app.js>var t="</p>";</script></head>
<body><!-- <p>hidden</p> --><h1>To<b>day</b></h1><p>Soup &amp;
  bread, 1 < 2<br><A HREF="/next?a=1&amp;b=2">more</A><table><tr><td>x</td><td>y</td></table>"""
EXPECTED_TEXT = "Café menu\nToday\nSoup & bread, 1 < 2\nmore\nx y"


def compute_sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(body, *http_headers, number=1, **fields):
    http_head = "\r\n".join(
        ["HTTP/1.1 200 OK", *(http_headers or ["Content-Type: text/html"]), "", ""]
    )
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:example:{number}>",
        "WARC-Date": "2025-01-02T03:04:05Z",
        "WARC-Target-URI": "https://example.com/",
        "WARC-Payload-Digest": compute_sha1_digest(body),
    }
    return warc.new_record((default_fields | fields).items(), http_head.encode() + body)


def make_warc_df(spark, records):
    return spark.createDataFrame(
        [tuple(record) for record in records], warc.RECORD_SCHEMA
    )


def test_derivatives_are_linked_and_preserve_source_headers_and_digests():
    source = make_response_record(
        SAMPLE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n c",
    )
    metadata, conversion = derive(source)
    metadata_fields, conversion_fields = (
        dict(warc.parse_fields(record.header)) for record in (metadata, conversion)
    )
    assert (metadata_fields["WARC-Type"], conversion_fields["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        != metadata_fields["WARC-Record-ID"]
    )
    for fields, record in (
        (metadata_fields, metadata),
        (conversion_fields, conversion),
    ):
        assert fields["WARC-Refers-To"] == "<urn:example:1>"
        assert (fields["WARC-Date"], fields["WARC-Target-URI"]) == (
            "2025-01-02T03:04:05Z",
            "https://example.com/",
        )
        assert (fields["WARC-Block-Digest"], int(fields["Content-Length"])) == (
            compute_sha1_digest(record.block),
            len(record.block),
        )
    assert conversion.block.decode() == EXPECTED_TEXT
    assert json.loads(metadata.block) == {
        "warc_headers": [line.split(": ") for line in source.header.split("\r\n")[1:]],
        "block_digest": {
            "declared": compute_sha1_digest(source.block),
            "actual": compute_sha1_digest(source.block),
            "matches": True,
        },
        "payload_digest": {
            "declared": compute_sha1_digest(SAMPLE_HTML.encode()),
            "actual": compute_sha1_digest(SAMPLE_HTML.encode()),
            "matches": True,
        },
        "http_status": 200,
        "http_headers": [
            ["Content-Type", "text/html"],
            ["Set-Cookie", "a"],
            ["Set-Cookie", "b, c"],
        ],
        "title": "Café menu",
        "metas": [{"name": "robots", "content": "a>b"}],
        "links": [
            {"tag": "script", "url": "/app.js"},
            {"tag": "a", "url": "/next?a=1&b=2"},
        ],
    }


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (
            b"3\r\n<p>\r\n5;x=y\r\ncaf\xc3\xa9\r\n0\r\n\r\n",
            ["Transfer-Encoding: chunked"],
        ),
        (
            gzip.compress("café".encode(), mtime=0),
            ["Content-Type: text/plain", "Content-Encoding: gzip"],
        ),
        (b"caf\xe9", ["Content-Type: TEXT/HTML; charset=ISO-8859-1"]),
        (
            b"<meta charset='latin-1'>caf\xe9",
            ["Content-Type: text/html; charset=nonsense"],
        ),
        ("café".encode("utf-16"), ["Content-Type: text/html; charset=utf-8"]),
    ],
)
def test_decodes_transfer_content_and_character_encodings(body, headers):
    assert derive(make_response_record(body, *headers))[1].block.decode() == "café"


@pytest.mark.parametrize(
    ("source", "problem"),
    [
        (make_response_record(b"\x89PNG", "Content-Type: image/png"), "not text"),
        (
            make_response_record(
                b"\xff\xff", "Content-Type: text/html", "Content-Encoding: gzip"
            ),
            "damaged compression",
        ),
        (
            make_response_record(
                b"x", "Content-Type: text/html", "Content-Encoding: br"
            ),
            "unknown content encoding",
        ),
        (warc.Record(make_response_record(b"").header, b""), "not an HTTP response"),
    ],
)
def test_unreadable_responses_report_error_in_metadata(source, problem):
    (metadata,) = derive(source)
    assert json.loads(metadata.block)["problem"] == problem
    assert "WARC-Concurrent-To" not in metadata.header


@pytest.mark.parametrize(
    ("declared", "matches"),
    [
        (compute_sha1_digest(b"other"), False),
        (f"SHA-256:{hashlib.sha256(b'x').hexdigest()}", True),
        ("crc:1", None),
        (None, None),
    ],
)
def test_declared_digests_are_verified(declared, matches):
    metadata, _ = derive(
        make_response_record(b"x", **{"WARC-Payload-Digest": declared})
    )
    assert json.loads(metadata.block)["payload_digest"]["matches"] is matches


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", "<a b='", "&#1", "<", "</title "]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    start_time = time.process_time()
    parse_page(opening * 100_000 + "&#" + "1" * 5000)
    assert time.process_time() - start_time < 2


def test_derivatives_handle_edge_case_long_and_duplicate_records(spark):
    long_text = " ".join(generate_text(1, 400_000).split())
    sources = [
        make_response_record(b""),
        make_response_record(b"twice", number=2),
        make_response_record(b"twice", number=2),
        make_response_record(long_text.encode()),
    ]
    sources += [
        (None, b"x"),
        (None, None),
        (make_response_record(b"", number=3).header, None),
        make_response_record(b"x", **{"WARC-Type": "request"}),
    ]
    derivatives_df = build_derivatives(
        with_conflicting_columns(make_warc_df(spark, sources))
    )
    assert "Exchange" not in get_physical_plan(derivatives_df)
    results = collect_sorted_tuples(
        derivatives_df.select(
            warc.header_field("warc-type").alias("type"), "block", "header"
        )
    )
    texts = [block for record_type, block, _ in results if record_type == "conversion"]
    assert texts == sorted([b"", b"twice", b"twice", long_text.encode()])
    assert (len(results), len(set(results))) == (9, 7)


def test_archives_round_trip_and_are_readable_by_other_tools(spark, tmp_path):
    sources = [
        make_response_record(
            bytes(range(256)) * number + b"\r\n\r\nWARC/1.1\r\n", number=number
        )
        for number in range(40)
    ]
    records_df = make_warc_df(
        spark, [*sources, (None, b"x"), ("WARC/1.0\r\nContent-Length: 9\r\nA: b", None)]
    ).coalesce(2)
    warc.write_archives(records_df, tmp_path / "a b", file_bytes=3000)
    expected = sorted([*sources, ("WARC/1.0\r\nA: b\r\nContent-Length: 0", b"")])
    assert (
        collect_sorted_tuples(warc.read_archives(spark, tmp_path / "a b")) == expected
    )
    assert (
        collect_sorted_tuples(warc.read_crawl(spark, f"{tmp_path}/a b/*.warc.gz"))
        == expected
    )

    files = sorted(tmp_path.glob("a b/*.warc.gz"))
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert len(files) > 4 and decompressed.startswith(
        sources[0].header.encode() + b"\r\n\r\n" + sources[0].block + b"\r\n\r\n"
    )
    (tmp_path / "whole.warc").write_bytes(decompressed)
    (tmp_path / "cut.warc").write_bytes(decompressed[:1000])
    assert (
        collect_sorted_tuples(warc.read_crawl(spark, tmp_path / "whole.warc"))
        == expected
    )
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_crawl(spark, tmp_path / "cut.warc").collect()
