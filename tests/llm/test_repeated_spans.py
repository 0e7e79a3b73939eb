import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ovenbook.llm import repeated_spans
from ovenbook.llm.induced_sort import sort_suffixes
from ovenbook.llm.repeated_spans import (
    find_repeated_spans,
    remove_repeated_spans,
    run_repeated_spans,
)
from ovenbook.llm.spill import SpillAllocator
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_table_rows,
)


def spans_by_brute_force(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    seen, spans = set(), []
    for text in texts:
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans.append([run.span() for run in re.finditer(b"x+", repeat_mask)])
    return spans


def assert_finds_all_spans(spark, texts, length=100, **options):
    actual = (
        find_repeated_spans(documents(spark, texts), length, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.spans)) for row in actual] == spans_by_brute_force(
        texts, length
    )


def assert_sorts_suffixes(text: bytes, limit: int, spill: SpillAllocator):
    suffix_array, lcp_array = map(
        np.concatenate, zip(*sort_suffixes(np.frombuffer(text, np.uint8), limit, spill))
    )
    expected = sorted(range(len(text) + 1), key=lambda start: text[start:])
    prefixes = [text[start : start + limit] for start in expected]
    assert suffix_array.tolist() == expected
    assert lcp_array.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


@settings(deadline=None, max_examples=150, database=None)
@given(
    symbols=st.lists(st.sampled_from(b"\0ab\xff"), max_size=50),
    repeats=st.integers(1, 4),
    limit=st.sampled_from([2, 9, 300]),
    block=st.integers(1, 70),
)
def test_induced_sort_matches_naive_sort(symbols, repeats, limit, block):
    for memory_bytes in (0, 2**20):
        assert_sorts_suffixes(
            bytes(symbols) * repeats, limit, SpillAllocator(None, memory_bytes, block)
        )


def test_sort_spills_to_disk_when_shard_exceeds_memory(tmp_path):
    spill = SpillAllocator(str(tmp_path), memory_bytes=256, block=64)
    assert isinstance(spill.zeros(1000, np.uint8).base, np.memmap)
    assert_sorts_suffixes(
        " ".join(
            apply_random_edits(generate_text(1, 300), seed, 3) for seed in range(6)
        ).encode(),
        100,
        spill,
    )
    assert not list(tmp_path.iterdir())


def test_spans_match_brute_force_on_realistic_documents(spark, small_dir):
    rows = sorted(read_table_rows(small_dir), key=lambda row: row["doc_id"])
    expected = []
    for row, spans in zip(
        rows, spans_by_brute_force([row["text"] for row in rows], 100)
    ):
        data = bytearray(row["text"].encode())
        size = len(data)
        for start, stop in reversed(spans):
            del data[start:stop]
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(data),
                len(spans),
                hashlib.sha256(data).hexdigest(),
            )
        )
    assert_same_rows(run_repeated_spans(spark, small_dir), expected)


def test_handles_boundaries_overlaps_and_long_texts(spark, tmp_path):
    passage = generate_text(1, 60, "abcdefgh")
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        passage,
        *(f"<{passage[10 : 10 + size]}>" for size in (99, 100, 101)),
        generate_text(3, 40, "xyz")[:60],
        generate_text(3, 40, "xyz")[60:120],
        generate_text(3, 40, "xyz"),
        *("a" * size for size in (100, 101, 70_000)),
        "é中" * 500,
        long_text,
        apply_random_edits(long_text, 1, 40) + passage,
    ]
    assert_finds_all_spans(
        spark, texts, spill=SpillAllocator(str(tmp_path), memory_bytes=4096, block=1000)
    )


@pytest.mark.parametrize("length", [16, 40])
def test_finds_dense_repeats_with_binary_alphabet(spark, length):
    rng = random.Random(length)
    assert_finds_all_spans(
        spark,
        ["".join(rng.choices("ab", [9, 1], k=size * 9)) for size in range(60)],
        length,
    )


def test_splits_skewed_anchor_with_many_contexts(spark, monkeypatch):
    segment_counts = []
    original_func = repeated_spans._firsts_in_crowds

    def spy(segments, length):
        segment_counts.append(segments.count())
        return original_func(segments, length)

    monkeypatch.setattr(repeated_spans, "_firsts_in_crowds", spy)
    line = generate_text(1, 30, "abcdefgh")[:92]
    assert_finds_all_spans(
        spark,
        [
            f"{generate_text(seed, 9, 'xy')}{line}{generate_text(-seed, 9, 'uv')}"
            for seed in range(1500)
        ],
    )
    assert segment_counts[0] > 1000


def test_removal_respects_utf8_boundaries_with_null_and_duplicate_ids(spark):
    passage = generate_text(1, 40, "abcdefgh")
    rows = [
        (None, passage),
        (3, f"é{passage}é"),
        (3, f"é{passage}é"),
        (4, f"x©{passage}èy"),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    deduplicated_df = remove_repeated_spans(
        docs.withColumns(dict.fromkeys(["spans", "_found", "doc_key"], F.lit("own")))
    )
    expected = [
        (*row, "own", "own") for row in (rows[1], rows[2], (4, "xy"), rows[4], rows[5])
    ]
    assert_same_rows(deduplicated_df.drop("spans"), expected)


def test_handles_empty_table_and_rejects_invalid_length(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="length"):
        find_repeated_spans(documents(spark, []), length=3)
