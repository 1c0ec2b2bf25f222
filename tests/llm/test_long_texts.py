"""Test that processing a very long text uses little memory beyond the output. All texts are synthetic."""

import tracemalloc
from collections import deque

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import simhash
from reelkin.llm.kernels import sections
from reelkin.llm.kernels.linear_svm import gram_features
from reelkin.llm.kernels.pretokenize import split_pieces
from reelkin.llm.kernels.spaced_seeds import SeedScheme, Words
from tests.llm.corpus import words

HYPOTHESIS_SETTINGS = settings(deadline=None, derandomize=True, database=None)
TEXTS = st.text("ab's.1 \n\t\xa0　é語😀", max_size=60)


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_section_splitting_preserves_text_and_pretoken_boundaries(texts):
    column = pa.array(texts, pa.string())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sections, "SECTION_BYTES", 5)
        patch.setattr(sections, "_SEARCH_BYTES", 3)
        parts = list(sections.split_sections(column))
    assert ["".join(row) for row in zip(*(part.to_pylist() for part in parts))] == texts
    assert (
        pa.concat_arrays([split_pieces(part)[0] for part in parts])
        == split_pieces(column)[0]
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_section_splitting_preserves_simhash(text, shingle_size):
    expected = simhash.compute_simhash(text.encode(), shingle_size)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "SECTION_BYTES", 3)
        assert simhash.compute_simhash(text.encode(), shingle_size) == expected


KERNELS = {
    "fingerprints": lambda column: [
        simhash.compute_simhash(column[0].as_buffer().to_pybytes())
    ],
    "pieces": lambda column: map(split_pieces, sections.split_sections(column)),
    "seeds": lambda column: (
        list(part.masked_seeds(SeedScheme())) for part in Words.in_sections(column, 13)
    ),
    "n-grams": gram_features,
}


@pytest.mark.parametrize("name", KERNELS)
def test_peak_memory_is_under_50_mib_for_20m_characters(name):
    column = pa.array([(f"{words(0, 30_000)}\n" * 100)[:20_000_000]])
    deque(KERNELS[name](pa.array(["lookup tables are built once"])), maxlen=0)
    tracemalloc.start()
    try:
        deque(KERNELS[name](column), maxlen=0)
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()
