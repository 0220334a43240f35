"""Tests for WARC reading and writing. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from priceband.llm.warc import FramingConfig, build_capture_index, read_warc, write_warc
from priceband.llm.warc_format import (
    format_record,
    format_response,
    parse_payload,
    parse_records,
    split_chunks,
)
from priceband.sources.tables import create_literal_table
from tests.llm.corpus import collect_row_counts, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n" * 9
PAGES = [
    (1, "http://a.test/", WARC_LIKE_PAYLOAD),
    (7, "http://b.test/ x\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (None, "http://c.test/é", WARC_LIKE_PAYLOAD),
    (2, None, None),
    (3, "http://d.test/", ""),
    (4, "http://e.test/", "twice"),
    (4, "http://e.test/", "twice"),
    (5, "http://f.test/", generate_text(0, 30_000)),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize(
    "min_bytes, refers_to",
    [
        (0, [7, None, 7, 3, None, 4, None, None]),
        (6, [7, None, 7, None, None, None, None, None]),
    ],
)
def test_pages_round_trip_with_segmentation_and_chunking(
    spark, tmp_path, min_bytes, refers_to
):
    framing = FramingConfig(min_bytes, segment_bytes=101, chunk_bytes=17)
    write_warc(
        create_literal_table(spark, PAGES, PAGE_SCHEMA), f"{tmp_path}/out", framing
    )
    records_df = read_warc(spark, f"{tmp_path}/out")
    expected = [
        (
            i and str(i),
            len((html or "").encode()),
            digest(html),
            "revisit" if ref else "response",
            ref and str(ref),
            "ok",
        )
        for (i, _, html), ref in zip(PAGES, refers_to)
    ]
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )
    assert collect_row_counts(build_capture_index(records_df), *columns) == Counter(
        expected
    )

    rows = records_df.collect()
    (injection_row,) = (row for row in rows if row.page_id == "7")
    assert (injection_row.payload.decode(), injection_row.url) == (
        WARC_LIKE_PAYLOAD,
        "http://b.test/%20x%0D%0AWARC-Type:%20revisit",
    )
    assert injection_row.n_segments > 5 and len({row.record_id for row in rows}) == len(
        PAGES
    )

    n_members = 0
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        record = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
        n_members = n_members + 1
        assert (
            decompressor.eof
            and record.startswith(b"WARC/1.1\r\n")
            and record.endswith(b"\r\n\r\n")
        )
    assert n_members == sum(row.n_segments for row in rows)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    message = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING:\r\n Chunked\r\n\r\n"
    message += b"3;note=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nLate: 1\r\n\r\n"

    def make_response(record_id, block, extra_fields=None):
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "Content-Type": "application/http; msgtype=response",
        }
        return format_record(fields | (extra_fields or {}), block)

    def make_segments(
        record_id, total_length=len(message), middle_block=message[30:60]
    ):
        fields = {"WARC-Type": "continuation", "warc-segment-origin-id": record_id}
        return [
            make_response(record_id, message[:30], {"WARC-Segment-Number": 1}),
            format_record(fields | {"WARC-Segment-Number": 2}, middle_block),
            format_record(
                fields
                | {"WARC-Segment-Number": 3, "WARC-Segment-Total-Length": total_length},
                message[60:],
            ),
        ]

    records = [
        *make_segments("whole"),
        make_segments("whole")[1],
        *make_segments("gap")[::2],
        *make_segments("headless")[1:],
    ]
    records += [*make_segments("endless")[:2], *make_segments("short", total_length=5)]
    records += [*make_segments("both"), make_segments("both", middle_block=b"?")[1]]
    records += [make_response("cut chunk", message[:70])]
    records += [
        make_response("altered", message, {"WARC-Payload-Digest": f"sha1:{digest('')}"})
    ]
    records += [
        make_response("mismeasured", message).replace(
            b"Content-Length: ", b"Content-Length: 9"
        )
    ]
    records += [
        format_record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "orphan",
                "WARC-Refers-To": "gone",
            },
            b"",
        )
    ]
    (tmp_path / "deeper").mkdir()
    (tmp_path / "one.warc").write_bytes(
        b"".join(records[::-2]) + make_response("cut file", message)[:-20]
    )
    (tmp_path / "deeper/two.warc.gz").write_bytes(
        gzip.compress(b"junk" + b"".join(records[-2::-2]))
    )

    status_by_id = dict.fromkeys(["gap", "headless", "endless"], "missing_segment")
    status_by_id |= dict.fromkeys(["mismeasured", "cut file"], "truncated")
    status_by_id |= {
        "short": "wrong_length",
        "both": "conflicting_segments",
        "cut chunk": "broken_http",
        "orphan": "ok",
    }
    expected = [
        ("whole", "ok", b"abc0123456789"),
        ("altered", "wrong_digest", b"abc0123456789"),
    ]
    actual_df = read_warc(spark, str(tmp_path))
    expected += [(*id_and_status, None) for id_and_status in status_by_id.items()]
    assert collect_row_counts(actual_df, "record_id", "status", "payload") == Counter(
        expected
    )
    revisits_df = build_capture_index(actual_df).filter("record_type = 'revisit'")
    assert collect_row_counts(revisits_df, "status", "refers_to") == {
        ("unresolved", None): 1
    }


@given(
    st.lists(st.binary() | st.just(WARC_LIKE_PAYLOAD.encode())),
    st.integers(1, 40),
    st.integers(1, 90),
)
def test_arbitrary_payloads_round_trip_for_any_chunk_and_read_size(
    payloads, chunk_bytes, read_bytes
):
    blocks = [format_response(payload, chunk_bytes) for payload in payloads]
    stream = b"".join(
        format_record({"WARC-Type": "response"}, block) for block in blocks
    )
    assert [
        parse_payload(block)
        for _, block in parse_records(split_chunks(stream, read_bytes))
    ] == payloads
