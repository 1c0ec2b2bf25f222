"""Tests for WARC round trips and capture assembly from hand-written records."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest

from reelkin.llm import captures, files, jobs, queries, warc
from reelkin.llm.kernels import http_bodies, warc_format
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, words, write_tables

# Synthetic pages, including a payload that mimics a record boundary and a URL with line breaks.
PAGES = [
    *(
        (n, f"http://example.com/{n}", text)
        for n, text in enumerate(EDGE_CASE_TEXTS, 10)
    ),
    *((n, None, "<p>copy</p>") for n in (5, 3, 3, 4, None)),
    (
        1,
        "http://example.com/é x\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
    ),
    (2, "", words(0, 400_000)),
]


def compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(
    record_type: str,
    record_id: str,
    block: bytes,
    *concurrent_to: str,
    refers_to: str | None = None,
) -> bytes:
    content_type = (
        "application/warc-fields"
        if record_type == "metadata"
        else f"application/http; msgtype={record_type}"
    )
    fields = [
        ("WARC-Type", record_type),
        ("warc-record-id", f"<{record_id}>"),
        ("Content-Type", content_type),
    ]
    fields += [
        ("WARC-Target-URI", f"<http://example.com/{record_id}>"),
        ("WARC-Refers-To", refers_to),
    ]
    return warc_format.serialize_record(
        fields + [("WARC-Concurrent-To", f"<{ref}>") for ref in concurrent_to], block
    )


def read_captures(spark, archive_dir):
    return captures.assemble_captures(
        materialize(warc.read_records(spark, str(archive_dir)))
    )


@pytest.mark.parametrize("size", ["small", "large"])
def test_round_trip_returns_first_occurrence_as_response_and_duplicates_as_revisits(
    spark, tmp_path, size, request
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    pages = PAGES + [(6, None, "<p>copy</p>")] * 8
    expected = []
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        expected.append((page_id, len(payload), compute_digest(payload), *type_and_ref))
    assert_same_rows(
        queries.warc_round_trip(spark, write_tables(tmp_path, pages=pages)), expected
    )


def test_captures_contain_full_payloads_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    capture_time = datetime(2020, 1, 2, tzinfo=UTC)
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        table(spark, tmp_path, "pages", PAGES), str(archive_dir), 1, capture_time
    )
    rows = read_captures(spark, archive_dir).withColumn(
        "page_id", captures.get_metadata_field("Page-ID").cast("long")
    )
    rows = rows.toArrow().to_pylist()
    expected = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert_same_rows(
        [(row["page_id"], row["response"]["payload"]) for row in rows], expected
    )
    assert sum(row["response"]["record_type"] == "revisit" for row in rows) == 4
    for row in rows:
        [request], [_], response = row["requests"], row["metadata"], row["response"]
        assert (row["date"], request["method"], response["status"]) == (
            capture_time,
            "GET",
            200,
        )
        assert response["declared_digest"] == f"sha1:{response['payload_digest']}"
    uris = {row["page_id"]: row["target_uri"] for row in rows}
    assert (uris[1], uris[2]) == (
        "http://example.com/é%20x%0D%0AWARC-Type:%20forged",
        "about:blank",
    )
    archives = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert all(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n")
        for archive in archives
    )


def test_resolves_bidirectional_and_transitive_links_across_files(spark, tmp_path):
    http_request = b"GET / HTTP/1.1\r\n\r\n"
    http_response = b"HTTP/1.1 404 Gone\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\nbody"
    first_archive = [
        make_record("warcinfo", "info", b""),
        make_record("response", "a", http_response, "a-request"),
        make_record("request", "b-request", http_request, "b"),
        make_record("metadata", "b-note", b"via: x\r\n", "b-request"),
        make_record("request", "orphan", http_request, "missing"),
        make_record("revisit", "lost", b"", refers_to="<missing>"),
    ]
    second_archive = [
        make_record("request", "a-request", http_request),
        make_record("revisit", "b", b"HTTP/1.1 304 Same\r\n\r\n", refers_to="<a>"),
        make_record("response", "hot", http_response),
        make_record("request", "hot-request", http_request, "hot"),
        *(make_record("metadata", f"hot-{n}", b"", "hot") for n in range(40)),
    ]
    (tmp_path / "1.warc.gz").write_bytes(b"".join(first_archive))
    (tmp_path / "again.warc.gz").write_bytes(b"".join(first_archive))
    (tmp_path / "2.warc").write_bytes(gzip.decompress(b"".join(second_archive)))
    records_df = materialize(warc.read_records(spark, str(tmp_path)))
    captures_df, overflow_df = map(
        materialize, captures.assemble(records_df, records_per_row=10)
    )
    nested_fields_df = captures_df.select(
        "capture_id",
        "response.status",
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
    )
    assert_same_rows(
        nested_fields_df.filter("capture_id <> 'hot'").toDF(*"abcde"),
        [
            ("a", 404, b"body", ["a-request"], []),
            ("b", 304, b"body", ["b-request"], ["b-note"]),
            ("orphan", None, None, ["orphan"], []),
            ("lost", None, None, [], []),
        ],
    )
    headers = captures_df.filter("capture_id = 'a'").first().response.headers
    assert headers == [("set-cookie", "a"), ("set-cookie", "b")]
    [hot_capture] = captures_df.filter("capture_id = 'hot'").collect()
    assert (
        len(hot_capture.requests) == 1
        and 40 - hot_capture.n_overflow == len(hot_capture.metadata) < 20
    )
    metadata_rows = [("hot", record.record_id) for record in hot_capture.metadata]
    metadata_rows += collect_rows(
        overflow_df.select("capture_id", "metadata.record_id")
    )
    assert_same_rows(metadata_rows, [("hot", f"hot-{n}") for n in range(40)])


def read_record_blocks(archive: bytes, compressed: bool) -> list[bytes | None]:
    """Return each record's content block, with None for each corrupt byte range."""
    records = warc_format.read_records(io.BytesIO(archive), compressed)
    return [
        None if ("warc-type", "damaged") in fields else block
        for fields, block in records
    ]


@pytest.mark.parametrize("packed", [True, False])
def test_truncated_archive_yields_complete_records_then_reports_corruption(packed):
    members = [
        make_record("resource", record_id, b"some content") for record_id in "ab"
    ]
    members = (
        members if packed else [gzip.decompress(member).rstrip() for member in members]
    )
    for length in range(1, len(members[1])):
        assert read_record_blocks(members[0] + members[1][:length], packed) == [
            b"some content",
            None,
        ]


@pytest.mark.parametrize("spoiled", [0, 1, 2])
def test_single_byte_corruption_loses_at_most_one_record(spoiled, monkeypatch):
    monkeypatch.setattr(warc_format, "_READ_BYTES", 50)
    blocks = [words(n, 30).encode() for n in range(3)]
    members = [make_record("resource", "a", block) for block in blocks]
    start = sum(map(len, members[:spoiled]))
    expected_if_corrupt = [*blocks[:spoiled], None, *blocks[spoiled + 1 :]]
    for offset in range(start, start + len(members[spoiled])):
        # Deliberately corrupt one byte. The gzip MTIME, XFL and OS header bytes do not affect decoding.
        archive = bytearray(b"".join(members))
        archive[offset] ^= 0x55
        assert read_record_blocks(archive, True) == (
            blocks if 4 <= offset - start < 10 else expected_if_corrupt
        )


def test_reader_handles_single_member_gzip_and_recovers_in_uncompressed_archives():
    raw_records = [
        gzip.decompress(make_record("resource", "a", block))
        for block in (b"one", b"two", b"three")
    ]
    assert read_record_blocks(gzip.compress(b"".join(raw_records)), True) == [
        b"one",
        b"two",
        b"three",
    ]
    raw_records[1] = raw_records[1].replace(b"Content-Length", b"Deliberately-Broken")
    assert read_record_blocks(b"".join(raw_records), False) == [b"one", None, b"three"]


def test_read_crawl_skips_and_reports_corrupt_gzip_member(spark, tmp_path, caplog):
    members = [
        bytearray(make_record("response", f"{n}", b"HTTP/1.1 200 OK\r\n\r\n%d" % n))
        for n in range(100)
    ]
    # The second gzip member is deliberately corrupted.
    members[1][40] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    jobs.read_crawl(spark, str(tmp_path), f"{tmp_path}/pages")
    pages_df = spark.read.parquet(f"{tmp_path}/pages").select("html")
    assert_same_rows(pages_df, [(f"{n}",) for n in range(100) if n != 1])
    [error_row] = spark.read.parquet(f"{tmp_path}/pages/{jobs.DAMAGE_FOLDER}").collect()
    assert (
        f"Bytes {len(members[0])} to {len(members[0] + members[1])} are lost"
        in error_row.reason
    )
    assert "1 damaged" in caplog.text


def test_corrupt_record_is_reported_as_row(spark, tmp_path):
    # The second record is deliberately corrupt.
    archive = (
        b"WARC/1.0\nWARC-Type:\n resource\nContent-Length: 2\n\nok\n\nnonsense\n\n"
    )
    (tmp_path / "a.warc").write_bytes(archive)
    records_df = warc.read_records(spark, str(tmp_path)).select(
        "position", "record_type"
    )
    assert_same_rows(records_df, [(0, "resource"), (1, "damaged")])


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(RuntimeError), files.publishing(f"file:{tmp_path}/a") as file:
        file.write(b"half")
        raise RuntimeError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with files.publishing(f"file:{tmp_path}/a") as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def encode_chunked(body: bytes) -> bytes:
    chunks = [body[start : start + 11] for start in range(0, len(body), 11)]
    return b"".join(
        b"%x;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def test_html_extraction_decodes_http_encodings_and_charsets(spark, tmp_path):
    page = "<p>Café for 5 €</p>"
    payload = page.encode()
    page_with_meta = f'<meta charset="iso-8859-15">{page}'
    # Synthetic responses; the body of "corrupt" is deliberately malformed.
    cases = {
        "plain": ("Server: x", payload, page),
        "both": (
            "Transfer-Encoding: chunked\r\nContent-Encoding: GZIP",
            encode_chunked(gzip.compress(payload)),
            page,
        ),
        "joined": ("Transfer-Encoding: chunked", payload, page),
        "deflated": ("Content-Encoding: deflate", zlib.compress(payload), page),
        "bare": ("Content-Encoding: deflate", zlib.compress(payload, wbits=-15), page),
        "latin": (
            "Content-Type: text/html; charset=ISO-8859-1",
            page.encode("cp1252"),
            page,
        ),
        "declared": (
            "Content-Type: text/html; charset=hex",
            page_with_meta.encode("iso-8859-15"),
            page_with_meta,
        ),
        "marked": (
            "Content-Type: text/html; charset=utf-8",
            page.encode("utf-16"),
            page,
        ),
        "long": (
            "Content-Encoding: gzip",
            gzip.compress(payload * 99_999),
            page * 99_999,
        ),
        "empty": ("Content-Encoding: gzip", b"", ""),
        "corrupt": ("Content-Encoding: gzip", b"\x1f\x8b nonsense", None),
        "unknown": ("Content-Encoding: other", payload, None),
    }
    archive = [
        *(
            make_record(
                "response",
                name,
                f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body,
            )
            for name, (headers, body, _) in cases.items()
        ),
        make_record(
            "response", "image", b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n"
        ),
        make_record("response", "gone", b"HTTP/1.1 404 Gone\r\n\r\n"),
        make_record("request", "orphan", b"GET / HTTP/1.1\r\n\r\n"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(archive))
    captures_df = materialize(read_captures(spark, tmp_path))
    pages_df = captures.extract_html_pages(
        captures_df.selectExpr("*", "1 AS html", "2 AS codings")
    )
    assert_same_rows(
        pages_df.select("capture_id", "html"),
        [(name, case[2]) for name, case in cases.items()],
    )
    errors_df = pages_df.select("capture_id", "problem").dropna()
    assert_same_rows(errors_df, [("corrupt", "corrupt"), ("unknown", "unknown coding")])
    oversized_df = captures.extract_html_pages(captures_df, largest_body=1_000).filter(
        "problem = 'too large'"
    )
    assert_same_rows(oversized_df.select("capture_id", "html"), [("long", None)])
    assert captures.extract_html_pages(captures_df.limit(0)).collect() == []


def test_decodes_prefix_of_truncated_body_and_rejects_decompression_bomb():
    text = words(0, 2_000).encode()
    encoded_body = encode_chunked(gzip.compress(text))
    prefix = http_bodies.decode_body(
        encoded_body[: len(encoded_body) // 2], "gzip, chunked"
    )
    assert prefix and text.startswith(prefix)
    with pytest.raises(http_bodies.BodyDecodeError, match="too large"):
        http_bodies.decode_body(encoded_body, "gzip, chunked", largest=len(text) - 1)
