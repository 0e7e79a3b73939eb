import tracemalloc
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ovenbook.llm.shingles import shingle_hashes, shingle_sets
from tests.llm.texts import apply_random_edits, generate_text, get_shingles


def assert_overlaps_match_shingles(texts: list[str], shingle_size: int):
    id_sets = shingle_sets([text.encode() for text in texts], shingle_size)
    string_sets = [get_shingles(text, shingle_size) for text in texts]
    overlaps = [len(np.intersect1d(*pair)) for pair in product(id_sets, repeat=2)]
    assert overlaps == [
        len(left & right) for left, right in product(string_sets, repeat=2)
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("aAb é \n\x0b\x1c\0", max_size=16), max_size=6), st.integers(1, 5)
)
def test_shingle_ids_match_only_when_words_match(texts, shingle_size):
    assert_overlaps_match_shingles(texts, shingle_size)


def test_shingle_ids_do_not_overflow_with_large_vocabulary():
    text = generate_text(1, 30_000)
    assert_overlaps_match_shingles([text, apply_random_edits(text, 1, 900), ""], 9)


def test_long_text_hashes_are_independent_of_block_boundaries():
    text = generate_text(2, 100_000).encode()
    assert (
        shingle_hashes(text, 5) == shingle_hashes(text.replace(b" ", b" \n\t"), 5)
    ).all()


def test_peak_memory_is_small_multiple_of_text_size():
    text = generate_text(3, 200_000).encode()
    tracemalloc.start()
    try:
        shingle_sets([text], 5)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 10 * len(text)
