"""Detect licenses by the digest of their canonical form, using only built-in Spark functions.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, comment markers,
list numbering, copyright notices, the holder's name and some spelling variants are ignored. Every
other word is significant, so a license with an added clause does not match the original.

Only complete units are compared: the whole document, each paragraph and each line. Their digests are
hash-joined to the known digests, and only matches are shuffled. Units without a known prefix cannot
match and are filtered out before hashing. A multi-paragraph license embedded in other text is also
detected when all of its paragraph digests appear consecutively.
"""

from __future__ import annotations

from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.license_texts import iter_known_texts
from reelkin.llm.rows import row_key, sanitize_text, join_findings
from reelkin.operators.joins import lookup_join
from reelkin.sources.scratch import materialize

# The parts of a document that a license can match, from widest to narrowest.
SCOPES = ["document", "paragraph", "passage", "line"]

# Equivalent spellings, as they appear after spaces and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}

# Text that varies between copies: the holder's name in three clauses, and a publisher's former addresses.
_REPLACEABLE = (
    r"(neitherthenameof).{1,80}?(?=northenamesof)|(isprovidedby).{1,80}?(?=asisandany)"
    r"|(innoeventshall).{1,80}?(?=beliable)"
    r"|5(?:1franklinst(?:reet)?fifthfloor|9templeplacesuite330)bostonma\d{9}usa"
)

# A prefix of this length is unaffected by spelling normalization.
_PREFIX_CHARS = min(len(commonprefix(pair)) for pair in EQUIVALENT_SPELLINGS.items())

# A copyright notice is "Copyright" or its symbol, followed by a year or placeholder. This excludes wrapped
# sentences that happen to start with the word. The notice extends to the end of the line or to a licensing
# clause, and includes "All rights reserved" on the next line.
_LICENSING_CLAUSE = r"[.,;] (?=[^.,;\r\n]{0,60}?(?:licen[cs]| under |permission|redistribut|free software;))"
_COPYRIGHT_LINE = (
    r"(?:copyright[: \t]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*\d{4})"
    rf"[^\r\n]*?(?:{_LICENSING_CLAUSE}|(?![^\r\n]))"
    r"(?:\r?\n[^\p{L}\p{N}\r\n]*+all rights reserved[^\p{L}\p{N}\r\n]*+(?![^\r\n]))?"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]+\D)"
_IGNORED_LINE_START = rf"\n(?:#![^\r\n]*|[^\p{{L}}\p{{N}}\r\n©(]*+(?:{_COPYRIGHT_LINE}|\(?{_LIST_MARKER}))"

# Matches a blank line or the last line of a comment block.
_BLOCK_END = r"\n\s*(?=\n)|(\n[ \t]*+(#|//|--|;)[^\n]*+)(?=\n(?![ \t]*+\2))"

# Matches one identifier and the operator that follows it in a compound SPDX expression.
_IDENTIFIER_TAG = "spdx-license-identifier:"
_OPERAND = rf"((?:{_IDENTIFIER_TAG}|\G(?!\A))[ \t(]*[\w.+-]+)[ \t)]+(?:and|or|with)\b"


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text and keep only significant letters, numbers and line breaks.

    A carriage return marks each block boundary: a blank line or the end of a comment.
    """
    lower = F.lower(F.concat(F.lit("\n"), F.replace(text, F.lit("\r\n"), F.lit("\n"))))
    lower = F.replace(
        F.replace(lower, F.lit("\r"), F.lit("\n")), F.lit("&"), F.lit("and")
    )
    blocks = F.regexp_replace(lower, _BLOCK_END, "$1\r")
    one_tag_per_line = F.regexp_replace(blocks, _OPERAND, f"$1\n{_IDENTIFIER_TAG}")
    paragraphs = F.when(
        text.contains("SPDX-") | text.contains("spdx-"), one_tag_per_line
    ).otherwise(blocks)
    # Most removed characters are spaces, and a literal replace strips them much faster than a regex.
    without_spaces = F.replace(
        F.regexp_replace(paragraphs, _IGNORED_LINE_START, "\n"), F.lit(" ")
    )
    return F.regexp_replace(without_spaces, r"[^a-z\p{L}\p{N}\r\n]+", "")


def _blocks(normalized: Column) -> Column:
    return F.array_remove(
        F.transform(
            F.split(normalized, "\r"), lambda lines: F.btrim(lines, F.lit("\n"))
        ),
        "",
    )


def _split_paragraphs(normalized: Column) -> Column:
    """Split at block boundaries and at lines left empty by normalization, such as a lone comment marker."""
    return _blocks(F.replace(normalized, F.lit("\n\n"), F.lit("\r")))


def _remove_line_breaks(lines: Column) -> Column:
    return F.replace(F.replace(lines, F.lit("\r")), F.lit("\n"))


def _text_prefix(text: Column) -> Column:
    return F.substring(text, 1, _PREFIX_CHARS).alias("opening")


def _canonical_digest(text: Column) -> Column:
    replacements = EQUIVALENT_SPELLINGS.items()
    standardized = reduce(
        lambda acc, replacement: F.replace(acc, *map(F.lit, replacement)),
        replacements,
        text,
    )
    return F.sha2(F.regexp_replace(standardized, _REPLACEABLE, "$1$2$3"), 256).alias(
        "digest"
    )


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return the license variants from `license_texts` as ``license_id, text`` rows."""
    return spark.createDataFrame(
        pa.table(list(zip(*iter_known_texts())), ["license_id", "text"])
    )


def build_license_digests(licenses: DataFrame) -> DataFrame:
    """Build a materialized digest lookup table from any set of ``license_id, text`` rows.

    Returns ``license_id, wording, n_parts, part, opening, digest``. Each text is indexed both as a
    single-part variant and with one part per paragraph. Rows with a null or an empty canonical form
    are dropped. A variant listed under several identifiers is assigned the smallest one.
    """
    paragraphs = F.transform(
        _split_paragraphs(_normalize_lines(F.col("text"))), _remove_line_breaks
    )
    texts = licenses.filter("license_id IS NOT NULL").select(
        "license_id", paragraphs.alias("paragraphs")
    )
    variants = F.array_distinct(
        F.array(F.array(F.array_join("paragraphs", "")), "paragraphs")
    )
    parts = F.transform(
        "form", lambda part: F.struct(_text_prefix(part), _canonical_digest(part))
    ).alias("parts")
    digests = (
        texts.select("license_id", F.explode(variants).alias("form"))
        .groupBy(parts)
        .agg(F.min("license_id").alias("license_id"))
        .selectExpr(
            "license_id",
            "xxhash64(parts) AS wording",
            "size(parts) AS n_parts",
            "posexplode(parts)",
        )
        .selectExpr("license_id", "wording", "n_parts", "pos AS part", "col.*")
    )
    return materialize(digests).filter("opening <> ''")


def _candidates(documents: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return digests of text units with a known prefix. ``place`` indexes a row's units, paragraphs first."""
    normalized = F.btrim(_normalize_lines(F.col("text")), F.lit("\r\n"))
    texts = documents.select(row_key(), sanitize_text("text")).select(
        "row_key", normalized.alias("text")
    )
    lines = F.split(F.replace("text", F.lit("\r")), "\n")
    other_units = F.array_except(
        F.concat(F.array("text"), _blocks(F.col("text")), lines), "paragraphs"
    )
    units = texts.withColumn("paragraphs", _split_paragraphs(F.col("text"))).select(
        "row_key",
        F.array_size("paragraphs").alias("n_paragraphs"),
        F.concat("paragraphs", other_units).alias("units"),
    )
    units = units.selectExpr(
        "row_key", "n_paragraphs", "posexplode_outer(units) AS (place, unit)"
    )
    unit = F.col("unit")
    scope = (
        F.when(unit.contains("\r"), "document")
        .when(unit.contains("\n"), "paragraph")
        .otherwise("line")
    )
    return lookup_join(
        units.select("*", _text_prefix(_remove_line_breaks(unit))), prefixes, "opening"
    ).select(
        *("row_key", "place", F.expr("place < n_paragraphs AS is_paragraph")),
        *(
            scope.alias("scope"),
            "opening",
            _canonical_digest(_remove_line_breaks(unit)),
        ),
    )


def find_license_matches(documents: DataFrame, digests: DataFrame) -> DataFrame:
    """Return ``row_key, license_id, scope`` for each ``document``, ``paragraph`` or ``line`` matching a license.

    A single-line paragraph is matched as a line, and a single-paragraph document as a paragraph.
    Consecutive paragraphs that match all of a license's paragraphs in order have scope ``passage``.
    """
    candidates = materialize(
        _candidates(documents, materialize(digests.select("opening").distinct()))
    )
    return (
        lookup_join(candidates, digests, ["opening", "digest"])
        .filter("n_parts = 1 OR is_paragraph")
        .withColumn("scope", F.expr("if(n_parts = 1, scope, 'passage')"))
        .groupBy(
            "row_key",
            "license_id",
            "scope",
            "wording",
            "n_parts",
            F.expr("place - part"),
        )
        .agg(F.array_size(F.collect_set("part")).alias("n_found"))
        .filter("n_found = n_parts")
        .select("row_key", "license_id", "scope")
    )


def scan_licenses(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id, has_license, license_ids, matches`` for each ``doc_id, text`` row.

    `licenses` has columns ``license_id, text`` and defaults to the built-in licenses. ``matches`` lists each
    license from `find_license_matches` with its widest ``scope``; both arrays are sorted. A whole-document
    match suppresses all others, such as notices quoted in the license. Null or empty texts have no license.
    Null IDs and duplicate rows are preserved, and other columns are ignored.
    """
    digests = build_license_digests(
        built_in_licenses(documents.sparkSession) if licenses is None else licenses
    )
    widest_scope = F.min_by(
        "scope", F.array_position(F.lit(SCOPES), F.col("scope"))
    ).alias("scope")
    matches_df = (
        find_license_matches(documents, digests)
        .groupBy("row_key", "license_id")
        .agg(widest_scope)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("license_id", "scope"))).alias(
                "matches"
            )
        )
    )
    scope_filter = "filter(matches, one -> one.scope = 'document' OR !array_contains(matches.scope, 'document'))"
    matches = F.coalesce("matches", F.array())
    return join_findings(
        documents, materialize(matches_df.withColumn("matches", F.expr(scope_filter)))
    ).select(
        "doc_id",
        F.col("matches").isNotNull().alias("has_license"),
        F.array_distinct(matches["license_id"]).alias("license_ids"),
        matches.alias("matches"),
    )
