"""Assemble WARC records into one nested row per capture.

Crawlers differ in the direction of their ``WARC-Concurrent-To`` references and may split a fetch's
records across files, so links are resolved in both directions with joins. These joins use only
identifiers; payloads are shuffled once, during final assembly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.kernels.arrays import SLICE_BYTES
from reelkin.llm.kernels.http_bodies import (
    MAX_BODY_BYTES,
    BodyDecodeError,
    transcode_to_utf8,
    decode_body,
)
from reelkin.llm.tasks import Batches, map_partitions
from reelkin.llm.warc import CONTENT_TYPES
from reelkin.operators.joins import skew_aware_join, lookup_join
from reelkin.operators.reports import union_all
from reelkin.sources.scratch import materialize

ATTACHED_TYPES = ("request", "metadata")

# Default approximate limit on the number of records of each type nested in a capture's row.
RECORDS_PER_ROW = 1_000


def _assign_capture_ids(records: DataFrame) -> DataFrame:
    """Return ``record_id, record_type, capture_id`` for requests and metadata, by BFS from content records.

    A record is assigned to a capture if it shares an id, its own or one it references, with a member.
    """
    edges = records.select(
        "record_id",
        "record_type",
        F.explode(F.array_append("concurrent_to", F.col("record_id"))).alias("id"),
    )
    frontier = edges.filter(F.col("record_type").isin(*CONTENT_TYPES))
    frontier = frontier.selectExpr("id", "record_id AS capture_id")
    pending = edges.filter(F.col("record_type").isin(*ATTACHED_TYPES))
    min_capture_id = F.min("capture_id").alias("capture_id")
    assignments = []
    while True:
        capture_lookup = materialize(frontier.groupBy("id").agg(min_capture_id))
        candidates = skew_aware_join(pending, capture_lookup, "id", "left").groupBy(
            "record_id"
        )
        candidates = materialize(
            candidates.agg(F.min("record_type").alias("record_type"), min_capture_id)
        )
        matched = candidates.filter("capture_id IS NOT NULL")
        unmatched = candidates.filter("capture_id IS NULL")
        assignments.append(matched)
        if unmatched.isEmpty() or matched.isEmpty():
            return reduce(
                DataFrame.unionByName,
                assignments,
                unmatched.withColumn("capture_id", F.col("record_id")),
            )
        frontier = skew_aware_join(pending, matched.drop("record_type"), "record_id")
        pending = materialize(lookup_join(pending, unmatched, "record_id", "left_semi"))


def _parse_header_fields(text: Column) -> Column:
    """Parse ``Name: value`` lines into structs, preserving order and lowercasing names."""
    header_lines = F.regexp_extract_all(text, F.lit(r"(?md)^[^\s:]+:.*"), 0)
    return F.transform(
        header_lines,
        lambda line: F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t\r")).alias(
                "value"
            ),
        ),
    )


def _nest_records_by_type(records: DataFrame) -> DataFrame:
    """Nest each record as a struct in the column for its record type."""
    http_head = F.col("http_head")
    record_type = F.col("record_type")
    headers = _parse_header_fields(http_head).alias("headers")
    status = (
        F.regexp_extract(http_head, r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status")
    )
    method = F.substring_index(http_head, " ", 1).alias("method")
    response = F.struct(
        *("file", "position", "record_id", "record_type", "refers_to", status, headers),
        *("declared_digest", "payload_bytes", "payload_digest", "payload"),
    )
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    metadata = F.struct(
        "record_id",
        "content_type",
        _parse_header_fields(text).alias("fields"),
        "payload",
    )
    return records.select(
        "record_id",
        F.struct(
            record_type.isin(*ATTACHED_TYPES).alias("is_attached"), "target_uri", "date"
        ).alias("fetch"),
        F.when(record_type.isin(*CONTENT_TYPES), response).alias("response"),
        F.when(
            record_type == "request", F.struct("record_id", method, headers, "payload")
        ).alias("request"),
        F.when(record_type == "metadata", metadata).alias("metadata"),
    )


def _resolve_revisits(records: DataFrame) -> DataFrame:
    """Return content records, filling each revisit's payload from the referenced record (null if missing)."""
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    payload_records = records.filter("record_type IN ('response', 'resource')")
    revisits = records.filter("record_type = 'revisit'").drop(*payload_cols)
    referenced_ids = materialize(
        revisits.selectExpr("refers_to AS record_id").distinct()
    )
    originals = materialize(
        lookup_join(
            payload_records.select("record_id", *payload_cols),
            referenced_ids,
            "record_id",
            "left_semi",
        )
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct(*payload_cols)).alias("original"))
        .select("refers_to", "original.*")
    )
    return payload_records.unionByName(
        lookup_join(revisits, originals, "refers_to", "left")
    )


class AssemblyResult(NamedTuple):
    """The captures, one per row, and the overflow records as ``capture_id, request, metadata``."""

    captures: DataFrame
    overflow: DataFrame


def assemble(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> AssemblyResult:
    """Group stored `records` into ``capture_id, target_uri, date, response, requests, metadata, n_overflow``.

    A capture consists of a response, revisit or resource record, which provides its id, and all request
    and metadata records transitively connected to it by concurrent-to links. A record equidistant from
    several captures is assigned to the smallest id; an orphan record becomes its own capture, with
    a null ``response``. Records are deduplicated, and other record types are dropped.

    A capture is always one row. If it has more than `records_per_row` records of a type, roughly that
    many are nested; the rest are counted in ``n_overflow`` and returned in the overflow table.
    """
    membership = _assign_capture_ids(records)
    group_keys = ["capture_id", "record_type"]
    oversized_groups = materialize(
        membership.groupBy(group_keys).count().filter(F.col("count") > records_per_row)
    )
    attached = _nest_records_by_type(
        records.filter(F.col("record_type").isin(*ATTACHED_TYPES))
    )
    attached = skew_aware_join(attached, membership, "record_id")
    overflow = attached.limit(0)
    if not oversized_groups.isEmpty():
        attached = materialize(
            lookup_join(
                attached,
                oversized_groups,
                group_keys,
                "left",
                membership.select(group_keys),
            )
        )
        within_limit = F.expr(
            f"count IS NULL OR pmod(xxhash64(record_id), count) < {records_per_row}"
        )
        attached, overflow = attached.filter(within_limit), materialize(
            attached.filter(~within_limit).distinct()
        )
    content = _nest_records_by_type(_resolve_revisits(records)).withColumn(
        "capture_id", F.col("record_id")
    )
    captures = (
        union_all(
            [content, attached, overflow.selectExpr("capture_id", "1 AS n_overflow")]
        )
        .groupBy("capture_id")
        .agg(
            F.min("fetch").alias("fetch"),
            F.min("response").alias("response"),
            F.sort_array(F.collect_set("request")).alias("requests"),
            F.sort_array(F.collect_set("metadata")).alias("metadata"),
            F.count("n_overflow").alias("n_overflow"),
        )
    )
    date = F.try_to_timestamp("fetch.date").alias("date")
    return AssemblyResult(
        captures.select("capture_id", "fetch.target_uri", date, *captures.columns[2:]),
        overflow.select("capture_id", "request", "metadata"),
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture from `assemble`, without the overflow table."""
    return assemble(records).captures


def get_metadata_field(name: str) -> Column:
    """Return the first value of a field in a capture's ``metadata``, or null if it is absent."""
    fields = F.filter(
        F.flatten("metadata.fields"), lambda field: field["name"] == name.lower()
    )
    return F.get(fields, 0)["value"]


def _get_response_header(name: str) -> Column:
    """Return all values of a response header as a comma-separated string."""
    headers = F.filter("response.headers", lambda header: header["name"] == name)
    return F.concat_ws(",", headers["value"])


def _decode_pages(largest_body: int, parts: Batches) -> Iterator[Iterator[list]]:
    rows, n_bytes = [], 0
    for batch in parts:
        for capture_id, url, body, encodings, content_type in zip(
            *(column.to_pylist() for column in batch)
        ):
            try:
                html, error_reason = (
                    transcode_to_utf8(
                        decode_body(body, encodings, largest_body), content_type
                    ),
                    None,
                )
            except BodyDecodeError as error:
                html, error_reason = None, str(error)
            rows.append((capture_id, url, html, error_reason))
            n_bytes += len(html or b"") + 256
            if n_bytes >= SLICE_BYTES:
                yield map(list, zip(*rows))
                rows, n_bytes = [], 0
    if rows:
        yield map(list, zip(*rows))


def extract_html_pages(
    captures: DataFrame, largest_body: int = MAX_BODY_BYTES
) -> DataFrame:
    """Return ``page_id, url, html, capture_id, problem`` for HTTP 200 captures with HTML or no content type.

    Bodies are dechunked, decompressed (gzip and deflate) and decoded with the page's character encoding.
    When ``html`` is null, ``problem`` gives the reason: ``missing``, ``corrupt``, ``unknown coding``, or
    ``too large`` if the decompressed body exceeds `largest_body` bytes. ``page_id`` is a hash of the
    capture id. Duplicate rows are preserved, and no shuffle is needed.
    """
    content_type = _get_response_header("content-type")
    html_captures = captures.filter(
        (F.col("response.status") == 200) & content_type.rlike("(?i)html|^$")
    )
    encodings = F.concat_ws(
        ",",
        _get_response_header("content-encoding"),
        _get_response_header("transfer-encoding"),
    )
    bodies = html_captures.select(
        "capture_id",
        "target_uri",
        "response.payload",
        encodings.alias("codings"),
        content_type.alias("type"),
    )
    schema = "capture_id string, url string, html binary, problem string"
    return map_partitions(
        bodies, partial(_decode_pages, largest_body), schema
    ).selectExpr(
        "xxhash64(capture_id) AS page_id",
        "url",
        "string(html) AS html",
        "capture_id",
        "problem",
    )
