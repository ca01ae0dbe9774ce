"""Test WARC round trips and segment reassembly. All pages and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import random

import pyarrow as pa
import pytest

from tests.helpers import assert_rows, rows
from tests.llm.corpus import LONG_TEXT, table
from tillroll.llm.warc import (
    SizeThresholds,
    list_archives,
    read_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from tillroll.llm.warc_format import (
    Malformed,
    extract_http_payload,
    build_http_response,
    record,
    segment_record,
)

CHUNKED = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
PAYLOAD = random.Random(0).randbytes(1000)


def pages(spark, values):
    return table(spark, values, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_warc_headers(page_id: int) -> dict:
    return {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{page_id}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
        "WARC-Target-URI": "http://example.com/",
        "Page-ID": page_id,
    }


def make_warc_segments(
    page_id: int, payload: bytes = PAYLOAD, size: int = 100
) -> list[bytes]:
    return list(
        segment_record(
            make_warc_headers(page_id), b"".join(build_http_response(payload, 64)), size
        )
    )


def test_round_trip_reassembles_segments_across_files(spark, tmp_path):
    html_with_delimiters = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n🛒" * 9
    html = {
        9: "é" * 50,
        4: "é" * 50,
        7: "é" * 50,
        1: "x" * 99,
        2: "x" * 99,
        3: None,
        5: "",
        -6: html_with_delimiters,
    }
    urls = {9: None, 4: "http://example.com/a b\r\nWARC-Type: é"}
    values = [
        (n, urls.get(n, "http://example.com/?a=%20"), text) for n, text in html.items()
    ]
    df = pages(spark, [*values, values[0], (None, None, "without an id")])
    files_df = write_archives(
        df, str(tmp_path / "a cräwl"), SizeThresholds(chunk=7, segment=50, file=3000)
    )

    record_types = {
        row.headers["warc-type"] for row in read_records(files_df).collect()
    }
    assert files_df.count() > 3 and record_types == {
        "warcinfo",
        "response",
        "revisit",
        "continuation",
    }
    captures_df = resolve_revisits(read_archives(files_df).cache(), "payload")
    assert_rows(
        captures_df.select("page_id", "payload", "record_type", "refers_to", "problem"),
        [
            (
                n,
                (text or "").encode(),
                *(("revisit", 4) if n in (7, 9) else ("response", None)),
                None,
            )
            for n, text in html.items()
        ],
    )
    assert {url for (url,) in rows(captures_df, "url")} == {
        "urn:page:9",
        "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9",
        "http://example.com/?a=%20",
    }


@pytest.mark.parametrize("html", [[], [LONG_TEXT]])
def test_round_trip_handles_empty_input_and_large_page(spark, tmp_path, html):
    files_df = write_archives(
        pages(spark, [(1, "", text) for text in html]), str(tmp_path)
    )
    assert rows(read_archives(files_df), "payload") == [
        (text.encode(),) for text in html
    ]


def test_segments_are_ordered_deduplicated_and_verified(spark, tmp_path):
    oversized_first_segment = make_warc_segments(6, size=101)[:1]
    bad_digest_headers = {
        **make_warc_headers(8),
        "WARC-Payload-Digest": "sha256:" + "0" * 64,
    }
    records = [
        *make_warc_segments(1),
        *make_warc_segments(2) * 2,
        *make_warc_segments(3)[:4],
        *make_warc_segments(3)[5:],
        *make_warc_segments(4)[:-1],
        *make_warc_segments(5)[1:],
        *oversized_first_segment,
        *make_warc_segments(6)[1:],
        *make_warc_segments(7),
        make_warc_segments(7, PAYLOAD[::-1])[3],
        record(bad_digest_headers, CHUNKED + b"0\r\n\r\n"),
        record(make_warc_headers(9), CHUNKED + b"5\r\nabc"),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a b.warc.gz").write_bytes(b"".join(records[::2]))
    (tmp_path / "plain.warc").write_bytes(gzip.decompress(b"".join(records[1::2])))
    segment_error = "missing or conflicting segment"
    captures_df = read_archives(list_archives(spark, f"{tmp_path}/*"))
    assert_rows(
        captures_df.select("page_id", "problem", "payload"),
        [
            (1, None, PAYLOAD),
            (2, None, PAYLOAD),
            *((page_id, segment_error, None) for page_id in (3, 4, None, 7)),
            (6, "wrong total length", None),
            (8, "wrong payload digest", None),
            (9, "broken chunk framing", None),
        ],
    )


def test_reports_one_conflict_per_reused_id_and_each_orphan_segment(spark, tmp_path):
    rng = random.Random(2)
    conflicting_segments = [
        segment
        for _ in range(200)
        for segment in make_warc_segments(1, rng.randbytes(300))
    ]
    orphan_segments = [
        record({"WARC-Segment-Number": 1, "Page-ID": n}, b"x") for n in (3, 4)
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([*conflicting_segments, *make_warc_segments(2), *orphan_segments])
    )
    captures_df = read_archives(list_archives(spark, str(tmp_path)))
    assert_rows(
        captures_df.select("page_id", "problem", "payload"),
        [
            (1, "missing or conflicting segment", None),
            (2, None, PAYLOAD),
            *((page_id, "segment without an origin", None) for page_id in (3, 4)),
        ],
    )


def test_corrupt_file_is_read_up_to_first_error(spark, tmp_path):
    first_record, second_record = (
        record(make_warc_headers(n), b"HTTP/1.0 200 OK\r\n\r\n" + PAYLOAD)
        for n in (1, 2)
    )
    (tmp_path / "cut.warc.gz").write_bytes(first_record + second_record[:-200])
    (tmp_path / "cut.warc").write_bytes(
        gzip.decompress(first_record + second_record)[:-200]
    )
    (tmp_path / "other.txt").write_text("no archive")
    captures_df = read_archives(list_archives(spark, str(tmp_path)))
    assert_rows(
        captures_df.selectExpr("payload", "substring_index(problem, '/', -1)"),
        [
            *2 * [(PAYLOAD, None)],
            (None, "cut.warc.gz"),
            (None, "cut.warc"),
            (None, "other.txt"),
        ],
    )


def test_chunk_extensions_and_trailers_are_skipped():
    body = b"A;name=value\r\n0\r\n\r\n56789\r\n002\nab\n0\r\nTrailer: x\r\n\r\n"
    assert extract_http_payload(CHUNKED + body) == b"0\r\n\r\n56789ab"


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"-1\r\n", b"x\r\n"]
)
def test_malformed_chunk_framing_raises(body):
    with pytest.raises(Malformed):
        extract_http_payload(CHUNKED + body)
