"""All archives in these tests, including the corrupt ones, are synthetic."""

import gzip
import json
import time

import pytest

from playtally.llm.warc import build_derivatives, read_archives, write_records
from playtally.llm.warc.records import (
    RECORD_END,
    is_digest_mismatch,
    compute_digest,
    parse_records,
    serialise,
)
from playtally.llm.warc.responses import extract_page, parse_response
from tests.llm.conftest import with_clashing_columns
from tests.support.comparing import sorted_rows

HTML = "Content-Type: text/html"
PAGE = (
    b"<!DOCTYPE html><title> Fish &amp; chips </title><script>if (a < b) '</p>'</script>"
    b"<!-- <p> --><P>One <a title='x > y' HREF=\"/a?b&amp;c\">li<b>nk</b></a>,"
    b" 1 < 2<br>Two<img src=p.png>"
)


def make_http_response(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def record(record_id, block, *extra_fields, kind="response"):
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", "2024-01-02T03:04:05Z"),
    ]
    fields += [("WARC-Target-URI", "http://é.example/"), *extra_fields]
    return serialise(fields, block) + RECORD_END


@pytest.fixture
def derive(spark):
    def run(*contents):
        rows = [(None, content) for content in contents]
        archives_df = spark.createDataFrame(rows, "archive string, content binary")
        return build_derivatives(with_clashing_columns(archives_df))

    return run


def test_derivatives_are_linked_and_round_trip_through_files(spark, tmp_path, target):
    block = make_http_response(PAGE, HTML, "Set-Cookie: a", "Set-Cookie: b", " folded")
    response = record("<urn:x:1>", block, ("WARC-Payload-Digest", compute_digest(PAGE)))
    request = record("<urn:x:0>", b"GET /", kind="request")
    (tmp_path / "in.warc.gz").write_bytes(
        gzip.compress(request) + gzip.compress(response)
    )
    derivatives_df = build_derivatives(
        read_archives(spark, str(tmp_path / "in.warc.gz"))
    )
    assert sorted_rows(derivatives_df.select("offset", "problem").distinct()) == [
        (len(request), None)
    ]

    write_records(derivatives_df, target)
    files = read_archives(spark, target).orderBy("archive").collect()
    conversion, metadata = (
        parsed for file in files for parsed in parse_records(file.content)
    )
    for parsed, record_type in ((conversion, "conversion"), (metadata, "metadata")):
        get_header = parsed.headers.get
        assert (get_header("WARC-Type"), get_header("WARC-Refers-To")) == (
            record_type,
            "<urn:x:1>",
        )
        assert get_header("WARC-Target-URI") == "http://é.example/"
        assert get_header("Source-Block-Digest") == compute_digest(block)
        assert get_header("Source-Payload-Digest") == compute_digest(PAGE)
        assert get_header("WARC-Block-Digest") == compute_digest(parsed.block)
    assert metadata.headers.get("WARC-Concurrent-To") == conversion.headers.get(
        "WARC-Record-ID"
    )
    assert conversion.block == b"Fish & chips\nOne link, 1 < 2\nTwo"

    metadata_json = json.loads(metadata.block)
    (source,) = parse_records(response)
    assert metadata_json["warc_headers"] == list(map(list, source.headers.fields))
    assert metadata_json["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b folded"],
    ]
    assert metadata_json["title"] == "Fish & chips"
    assert metadata_json["links"] == [["a", "/a?b&c"], ["img", "p.png"]]


@pytest.mark.parametrize(
    "block",
    [
        make_http_response("é".encode("latin-1"), f"{HTML}; charset=ISO-8859-1"),
        make_http_response(b"<meta charset='latin-1'>\xe9", HTML),
        make_http_response("é".encode(), f"{HTML}; charset=unheard-of"),
        make_http_response(gzip.compress("é".encode()), HTML, "Content-Encoding: gzip"),
        make_http_response(
            b"1\r\n\xc3\r\n1;x\r\n\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
        ),
        make_http_response(
            "é".encode(), "Content-Type: text/plain", "Transfer-Encoding: chunked"
        ),
    ],
)
def test_payloads_are_decoded(block):
    assert extract_page(parse_response(block)).text == "é"


@pytest.mark.parametrize(
    "unclosed", [b"<a b", b"<!--", b"<script>", b'<a b="', b"<a b= "]
)
def test_unclosed_markup_is_parsed_in_linear_time(unclosed):
    start_time = time.process_time()
    assert (
        extract_page(
            parse_response(make_http_response(b"text" + unclosed * 100_000, HTML))
        ).text
        == "text"
    )
    assert time.process_time() - start_time < 2


def test_hex_and_base32_digests_are_verified():
    assert not is_digest_mismatch(
        "SHA1:a9993e364706816aba3e25717850c26c9cd0d89d", b"abc"
    )
    assert not is_digest_mismatch("sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5", b"abc")
    assert not is_digest_mismatch("unknown:1", b"abc")
    assert is_digest_mismatch("sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5", b"abd")


def test_corruption_is_reported_without_losing_other_records(derive):
    valid_record = record("sound", make_http_response(b"WARC/1.1\r\n\r\n", HTML))
    derivatives_df = derive(
        b"stray\nbytes\n"
        + record("image", make_http_response(b"\x89", "Content-Type: image/png")),
        record(
            "forged",
            make_http_response(b"x", HTML),
            ("WARC-Payload-Digest", compute_digest(b"y")),
        ),
        record("zipped", make_http_response(b"\xff", HTML, "Content-Encoding: gzip"))
        + record("dns", b"1.2.3.4"),
        b"WARC/1.0\r\nWARC-Record-ID: endless\r\n\r\nblock\r\n" + valid_record,
        record("cut", b"1234")[:-6],
        gzip.compress(record("lost", b""))[:20],
    )
    assert sorted_rows(
        derivatives_df.select("refers_to", "record_type", "problem")
    ) == [
        (None, None, "bytes outside any record"),
        (None, None, "damaged compression"),
        ("cut", None, "record cut short"),
        ("dns", "metadata", "not an HTTP response"),
        ("endless", None, "no valid length"),
        ("forged", "metadata", "payload digest does not match"),
        ("image", "metadata", None),
        ("sound", "conversion", None),
        ("sound", "metadata", None),
        ("zipped", "metadata", "payload cannot be inflated"),
    ]


def test_handles_null_empty_large_and_duplicate_archives(derive):
    large_record = record(None, make_http_response(b"<p>word" * 200_000, HTML))
    derivatives_df = derive(
        None,
        b"",
        record("empty", make_http_response(b"", HTML)),
        large_record,
        large_record,
    )
    conversions_df = derivatives_df.filter("record_type = 'conversion'").select(
        "refers_to", "record"
    )
    first, duplicate, empty = sorted_rows(conversions_df)
    assert first == duplicate and first[0] is None
    assert next(parse_records(first[1])).block.split() == [b"word"] * 200_000
    assert next(parse_records(empty[1])).block == b""
    assert derive().collect() == []
