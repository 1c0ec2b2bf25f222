"""Write pages to WARC archives and read arbitrary WARC archives into a DataFrame of records.

See `reelkin.llm.captures` for reassembling the records of each fetch.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import files
from reelkin.llm.kernels import warc_format
from reelkin.llm.kernels.arrays import SLICE_BYTES
from reelkin.llm.rows import row_key, drop_rows_by_key
from reelkin.llm.tasks import Batches, map_partitions
from reelkin.operators.joins import lookup_join
from reelkin.sources.scratch import materialize, scratch_scope

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Record types that contain or reference fetched content.
CONTENT_TYPES = ("response", "revisit", "resource")

RECORD_SCHEMA = (
    "file string, position bigint, record_id string, record_type string, target_uri string, date string,"
    " concurrent_to array<string>, refers_to string, content_type string, declared_digest string,"
    " http_head string, payload_bytes bigint, payload_digest string, payload binary"
)

_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#]*@)?([^/?#]*))?([^#]*)")


class _Page(NamedTuple):
    """A page to write. Revisits have no payload; ``shared`` holds the digest of a deduplicated payload."""

    page_id: int | None
    url: str | None
    payload: bytes | None
    shared: bytes | None


def _sha1(column: str) -> Column:
    return F.unhex(F.sha1(column))


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _serialize_capture(
    page: _Page, folder: str, location: tuple[str, int], date: str
) -> bytes:
    """Serialize a page's request, response (or revisit) and metadata records."""
    url = _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), page.url or "about:blank")
    host, path = _HOST_AND_PATH.match(url).groups("")
    is_revisit = page.payload is None
    original_id = page.shared and _record_id(folder, page.shared)
    content_id = (
        original_id if original_id and not is_revisit else _record_id(folder, location)
    )

    def build_record(
        record_type: str, content_type: str, block: bytes, *fields: tuple[str, str]
    ) -> bytes:
        is_auxiliary = record_type not in CONTENT_TYPES
        common_fields = [
            ("WARC-Type", record_type),
            (
                "WARC-Record-ID",
                _record_id(content_id, record_type) if is_auxiliary else content_id,
            ),
            ("WARC-Concurrent-To", content_id if is_auxiliary else None),
            ("WARC-Date", date),
            ("WARC-Target-URI", url),
        ]
        return warc_format.serialize_record(
            [*common_fields, *fields, ("Content-Type", content_type)], block
        )

    digest = base64.b32encode(
        page.shared or hashlib.sha1(page.payload).digest()
    ).decode()
    revisit_fields = [
        ("WARC-Profile", REVISIT_PROFILE),
        ("WARC-Refers-To", original_id),
    ] * is_revisit
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (
        page.payload or b""
    )
    return (
        build_record("request", "application/http;msgtype=request", request)
        + build_record(
            "revisit" if is_revisit else "response",
            "application/http;msgtype=response",
            response,
            ("WARC-Payload-Digest", f"sha1:{digest}"),
            *revisit_fields,
        )
        + build_record(
            "metadata",
            "application/warc-fields",
            warc_format.serialize_fields([("page-id", page.page_id)]),
        )
    )


def _write_archive(folder: str, date: str, parts: Batches) -> Iterator[list]:
    file_name = files.partition_file_name(".warc.gz")
    n_pages = 0
    n_bytes = 0
    with files.publishing(f"{folder}/{file_name}") as archive:
        for row in chain.from_iterable(
            zip(*(column.to_pylist() for column in batch)) for batch in parts
        ):
            n_bytes += archive.write(
                _serialize_capture(_Page(*row), folder, (file_name, n_pages), date)
            )
            n_pages += 1
    yield [[file_name], [n_pages], [n_bytes]]


def _assign_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return `_Page` rows with duplicates turned into revisits. Matching uses digests, not full payloads."""
    key = row_key("page_id", "url", "payload")
    digests = materialize(
        pages.filter(F.length("payload") >= min_revisit_bytes).select(
            key,
            "url",
            _sha1("payload").alias("shared"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    first_row = F.min(
        F.struct(F.col("row_key.id").isNull(), "row_key", "serial")
    ).alias("first")
    originals = materialize(
        digests.groupBy("shared")
        .agg(first_row, F.count("*").alias("n"))
        .filter("n > 1")
    )
    revisits = materialize(
        lookup_join(digests, originals, "shared").filter("serial <> first.serial")
    )
    revisit_keys = materialize(
        revisits.selectExpr("row_key", "row_key = first.row_key AS keep_one").distinct()
    )
    responses = drop_rows_by_key(pages, key, revisit_keys).withColumn("row_key", key)
    responses = lookup_join(
        responses, originals.select("first.row_key", "shared"), "row_key", "left"
    )
    revisits = revisits.selectExpr(
        "row_key.id AS page_id", "url", "binary(NULL) AS payload", "shared"
    )
    return responses.select(*_Page._fields).unionByName(revisits)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write each ``page_id, url, html`` row as one capture to a new `folder`, with one file per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest id
    (nulls last) becomes the response, and the rest, including duplicate rows, become revisits. The
    payload is the UTF-8 encoded HTML, or empty if null. A null or empty URL is written as
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. A non-null id is
    stored in the capture's ``page-id`` metadata field. Other columns are ignored. A Parquet
    ``manifest`` of the archives is written last, and is the only output for empty input.
    """
    spark = pages.sparkSession
    folder = files.prepare_output_folder(spark, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    with scratch_scope(spark):
        captures = _assign_revisits(pages, min_revisit_bytes)
        write = partial(_write_archive, folder, date)
        manifest = map_partitions(
            captures, write, "file string, n_captures bigint, n_bytes bigint"
        )
        manifest.write.parquet(f"{folder}/manifest")


def _build_record_row(
    path: str, position: int, fields: warc_format.Fields, block: bytes, payloads: bool
) -> tuple:
    get_field = dict(fields).get
    record_type = get_field("warc-type", "").lower()
    content_type = get_field("content-type")
    is_http = content_type and content_type.lower().startswith("application/http")
    http_head, payload = warc_format.split_http(block) if is_http else (None, block)
    has_content = record_type in ("response", "resource")
    return (
        path,
        position,
        get_field("warc-record-id", "").strip("<>") or f"{path}#{position}",
        record_type,
        get_field("warc-target-uri", "").removeprefix("<").removesuffix(">") or None,
        get_field("warc-date"),
        [
            value.strip("<>")
            for name, value in fields
            if name == "warc-concurrent-to" and value
        ],
        get_field("warc-refers-to", "").strip("<>") or None,
        content_type,
        get_field("warc-payload-digest"),
        http_head,
        len(payload),
        (
            base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if has_content
            else None
        ),
        payload if payloads or not has_content else None,
    )


def _iter_records(path: str) -> Iterator[tuple[warc_format.Fields, bytes]]:
    with files.open_file(path) as archive:
        yield from warc_format.read_records(
            archive, named_as_packed=path.endswith(".gz")
        )


def _read_archives(payloads: bool, parts: Batches) -> Iterator[Iterator[list]]:
    rows, n_bytes = [], 0
    for path in chain.from_iterable(paths.to_pylist() for (paths,) in parts):
        for position, (fields, block) in enumerate(_iter_records(path)):
            rows.append(_build_record_row(path, position, fields, block, payloads))
            n_bytes += len(block) + 64 * len(fields)
            if n_bytes >= SLICE_BYTES:
                yield map(list, zip(*rows))
                rows, n_bytes = [], 0
    if rows:
        yield map(list, zip(*rows))


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read each record in the ``.warc`` and ``.warc.gz`` files under `path` as a `RECORD_SCHEMA` row.

    Files are streamed, so they can be of any size. ``payload`` is the raw record block without any HTTP
    headers. For responses and resources, ``payload_digest`` is the base32 SHA-1 of the bytes read; if
    `payloads` is false, their size and digest are still computed but the payload is dropped. A corrupt
    byte range becomes a row of type ``damaged`` without affecting other records. A missing record id
    is generated from the file path and position.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return map_partitions(
        reader.load(path).select("path"),
        partial(_read_archives, payloads),
        RECORD_SCHEMA,
    )


def report_corrupt_records(records: DataFrame) -> DataFrame:
    """Return ``file, position, reason`` for each byte range that `read_records` could not parse."""
    corrupt_records = records.filter(F.col("record_type") == warc_format.DAMAGED)
    return corrupt_records.selectExpr("file", "position", "string(payload) AS reason")
