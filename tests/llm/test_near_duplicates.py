from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenbook.llm import bucket_pairs, near_duplicates
from ovenbook.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    run_near_duplicates,
)
from ovenbook.llm.odd_sketches import (
    band_shape,
    hamming_distances,
    estimate_similarity,
    similarity_lower_bound,
    compute_sketch,
)
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    get_shingles,
    read_table_rows,
)


def cluster_by_brute_force(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            merged = {components[left], components[right]}
            components = {
                doc_id: min(merged) if root in merged else root
                for doc_id, root in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    ]


def build_edge_case_corpus() -> list[str | None]:
    base = generate_text(1, 200)
    boilerplate = generate_text(2, 60)
    words = generate_text(3, 400).split()
    near_threshold = [
        apply_random_edits(base, seed, 1 + seed % 8) for seed in range(70)
    ]
    mostly_boilerplate = [
        f"{boilerplate} {generate_text(100 + seed, 2 + seed % 25)}"
        for seed in range(70)
    ]
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 200, 10)
    ]
    exactly_80_and_79_percent = [
        " ".join(generate_text(seed, 103).split()[:end])
        for seed, end in [(4, 83), (5, 82)]
    ]
    return [
        *EDGE_CASE_TEXTS * 2,
        *near_threshold,
        base,
        *mostly_boilerplate,
        *sliding_windows,
        *exactly_80_and_79_percent,
        generate_text(4, 103).upper().replace("É", "é"),
        generate_text(5, 103),
    ]


def test_groups_match_brute_force_on_realistic_documents(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(small_dir)}
    assert_same_rows(
        run_near_duplicates(spark, small_dir), cluster_by_brute_force(texts, 4)
    )


@pytest.mark.parametrize("with_nearest", [True, False])
def test_multi_block_buckets_preserve_connected_components(
    spark, monkeypatch, with_nearest
):
    monkeypatch.setattr(bucket_pairs, "BLOCK_MEMBERS", 8)
    if not with_nearest:
        monkeypatch.setattr(
            near_duplicates,
            "nearest_pairs",
            lambda *args: bucket_pairs.nearest_pairs(*args).limit(0),
        )
    texts = build_edge_case_corpus()
    groups = near_duplicate_groups(documents(spark, texts), shingle_words=4)
    expected = cluster_by_brute_force(dict(enumerate(texts)), 4)
    assert_same_rows(
        groups.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )


def test_large_group_needs_linear_number_of_comparisons(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._EdgeSearch._confirmed

    def confirmed_spy(search, pairs):
        pair_counts.append(pairs.count())
        return original_confirmed(search, pairs)

    monkeypatch.setattr(near_duplicates._EdgeSearch, "_confirmed", confirmed_spy)
    base = generate_text(1, 150)
    groups = near_duplicate_groups(
        documents(spark, [apply_random_edits(base, seed, 1) for seed in range(900)])
    )
    assert groups.select("component_id").distinct().collect() == [(0,)]
    assert sum(pair_counts) <= 2 * 900


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 30)
    rows = [
        (7, long_text),
        (7, long_text),
        (None, apply_random_edits(long_text, 1, 50)),
        (7, short_text),
        (None, "alone"),
        (1, None),
        (2, None),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    conflicting_columns = dict.fromkeys(
        ["kept", "_kept", "doc_key", "node", "a.b"], F.lit("own")
    )
    expected = [(*row, *["own"] * 5) for row in [(7, long_text), *rows[3:]]]
    assert_same_rows(
        drop_near_duplicates(docs.withColumns(conflicting_columns)), expected
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_odd_sketches_are_precise_for_similar_texts(spark):
    texts = [
        apply_random_edits(generate_text(1, 600), seed, seed % 14)
        for seed in range(100)
    ]
    rows = (
        documents(spark, texts)
        .select(compute_sketch("text", 5, 0.8)["sketch"])
        .collect()
    )
    sketches = np.stack([np.frombuffer(sketch, np.uint64) for (sketch,) in rows])
    first, *_ = shingle_sets = [get_shingles(text, 5) for text in texts]
    exact_jaccard = np.array(
        [len(first & other) / len(first | other) for other in shingle_sets]
    )
    (estimates,) = estimate_similarity(hamming_distances(sketches[:1], sketches))
    assert np.abs(estimates - exact_jaccard).mean() < 0.02
    assert (
        estimates[exact_jaccard >= 0.8] >= similarity_lower_bound(0.8)
    ).all() and similarity_lower_bound(0.8) > 0.65


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.95, 1.0])
def test_lsh_false_negative_rate_is_low_at_threshold(threshold):
    bands, rows = band_shape(threshold)
    assert (1 - threshold**rows) ** bands <= 1e-6
