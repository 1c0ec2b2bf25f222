"""Small test tables for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from reelkin.llm.tables import SCHEMAS

# The operators' output and intermediate column names. Added to every table to catch name collisions.
CONFLICTING_COLUMNS = (
    "row_key _row_key copy keep_one fingerprint component_id ids offsets start score lang_pred held_out"
    " found pos rank vector payload shared serial words overlaps matches digest segment kind count a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two words",
    "1234 ?!",
    "ÉCOLE école İstanbul ẞ straße",
    "日本語のテキスト、そして 😀🇫🇷 emoji\x00\x1f end",
    "it's we'll they'RE ''s 'l 'r've\r\n\r\n  indented   \n",
    "<|endoftext|> is only a string",
]


def words(seed: int, count: int, vocabulary: int = 50_000) -> str:
    """Generate `count` random filler words. Different seeds are unlikely to share word sequences."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


def assign_doc_ids(texts: list[str | None], first_id: int = 0) -> list[tuple]:
    return list(enumerate(texts, first_id))


def make_edge_case_documents() -> list[tuple]:
    """Build ``doc_id, text`` rows with unusual or long texts, extreme or null IDs, and duplicate IDs and rows."""
    rows = assign_doc_ids(
        [*EDGE_CASE_TEXTS, words(1, 250_000), "ab" * 20_000, words(2, 60)]
    )
    return [
        *rows,
        rows[-1],
        (3, words(3, 40)),
        (None, words(4, 30)),
        (-(2**63), "low"),
        (2**63 - 1, "high"),
    ]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to `data_dir`. Rows may omit trailing columns; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(DataType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.array(["clash"] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def table(
    spark: SparkSession, data_dir: Path, name: str, rows: list[tuple]
) -> DataFrame:
    """Write `rows` as table `name`, with the conflicting columns added, and read it as a DataFrame."""
    return spark.read.parquet(
        f"{write_tables(data_dir, **{name: rows})}/{name}.parquet"
    )
