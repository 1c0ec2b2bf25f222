"""Test that token files and archives are complete even when worker processes fail during the write."""

import subprocess
import sys
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelkin.llm import queries
from reelkin.llm.tables import vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm import lost_workers
from tests.llm.corpus import assign_doc_ids, words, write_tables

N_DISTINCT = 40
TEXTS = assign_doc_ids([words(n % N_DISTINCT, 300) for n in range(60)])


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("lost")
    data_dir = write_tables(
        output_dir / "data",
        documents=TEXTS,
        pages=[(page_id, None, text) for page_id, text in TEXTS],
    )
    command = [sys.executable, "-m", lost_workers.__name__, data_dir, output_dir]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=600)
    return output_dir


def test_token_files_contain_each_document_exactly_once_in_order(output):
    assert len(list((output / "deaths" / "tokens").iterdir())) == 3
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.TOKENIZER_FILE))
    expected = []
    offset = 0
    for doc_id, text in TEXTS:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_ID],
            "<u4",
        )
        expected.append((doc_id, offset, len(token_ids), crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(pq.read_table(output / "tokens"), expected)


def test_archives_contain_each_page_exactly_once_with_revisit_records(output):
    assert list((output / "deaths" / "captures").iterdir())
    actual = pq.read_table(
        output / "captures", columns=["page_id", "payload_bytes", "refers_to"]
    )
    expected = [
        (page_id, len(text), page_id - N_DISTINCT if page_id >= N_DISTINCT else None)
        for page_id, text in TEXTS
    ]
    assert_same_rows(actual, expected)
