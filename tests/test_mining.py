"""Tests comparing basket and recipe mining with brute force, including inputs too large for the default code path."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ovenbook.mining.bundles import find_frequent_bundles, select_short_menu
from ovenbook.mining.pairs import _count_partners_with_bulk, compute_basket_centrality
from ovenbook.mining.recipes import run_recipe_families, run_similar_recipes
from ovenbook.operators.baskets import BULK_SIZE, Baskets
from ovenbook.operators.joins import Lookup
from ovenbook.operators.links import symmetrize_edges
from ovenbook.operators.similar_sets import _find_long_set_candidates, find_similar_sets
from ovenbook.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.tables import create_table_df, line

ITEM_NAMES = [f"p{i:02d}" for i in range(24)]


def generate_random_orders():
    rng = random.Random(4)
    orders = [
        rng.choices(ITEM_NAMES, range(24, 0, -1), k=rng.choice([1, 2, 2, 3, 4, 8]))
        for _ in range(150)
    ]
    # An isolated star graph is the worst case for PageRank convergence.
    return [
        *orders,
        ITEM_NAMES,
        ITEM_NAMES[6:],
        ["hub", "left"],
        ["hub", "right"],
        ["alone"] * 9,
    ]


ORDERS = generate_random_orders()
BASKETS = [sorted(set(order)) for order in ORDERS]


@pytest.fixture(
    scope="module", params=[BULK_SIZE, 4], ids=["ordinary", "with bulk orders"]
)
def baskets(spark, request):
    ignored_lines = [
        line(None, pizza="p00"),
        line(1, pizza=None),
        line(1, pizza="returned", quantity=-1),
    ]
    lines = [
        line(order_id, pizza=name)
        for order_id, order in enumerate(ORDERS)
        for name in order
    ]
    order_baskets = Baskets.of(
        create_table_df(spark, "pizza_sales", lines + ignored_lines),
        bulk_size=request.param,
    )
    assert (order_baskets.bulk is None, order_baskets.count) == (
        request.param == BULK_SIZE,
        len(ORDERS),
    )
    return order_baskets


def count_subsets(size):
    return Counter(
        subset for basket in BASKETS for subset in combinations(basket, size)
    )


@pytest.mark.parametrize("min_orders", [1, 3])
def test_pair_counts(baskets, min_orders):
    expected = [
        (*pair, count)
        for pair, count in count_subsets(2).items()
        if count >= min_orders
    ]
    assert_same_rows(baskets.pair_counts(min_orders), expected)


def test_finds_frequent_bundles_of_every_size(baskets):
    expected = [
        (list(subset), size, count, count / len(BASKETS))
        for size in range(2, 7)
        for subset, count in count_subsets(size).items()
        if count >= 4
    ]
    assert 3 < max(row[1] for row in expected) < 6
    assert_same_rows(find_frequent_bundles(baskets, min_orders=4), expected)


def test_short_menu_matches_greedy_set_cover_and_stops_at_full_coverage(baskets):
    expected, uncovered = [], BASKETS
    while uncovered:
        counts = Counter(name for basket in uncovered for name in basket)
        top_item = min(counts, key=lambda name: (-counts[name], name))
        uncovered = [basket for basket in uncovered if top_item not in basket]
        covered_count = len(BASKETS) - len(uncovered)
        expected.append(
            (
                len(expected) + 1,
                top_item,
                counts[top_item],
                covered_count,
                covered_count / len(BASKETS),
            )
        )
    assert_same_rows(select_short_menu(baskets, size=50), expected)


def test_centrality_solves_pagerank_equations(baskets, monkeypatch):
    monkeypatch.setattr("ovenbook.operators.pagerank._LINKS_PER_PIECE", 5)
    pair_counts = count_subsets(2)
    names = sorted({name for pair in pair_counts for name in pair})
    weights = np.array(
        [[pair_counts[min(a, b), max(a, b)] for a in names] for b in names]
    )
    coefficients = np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(names), 0.15 / len(names))
    )

    actual = sorted(compute_basket_centrality(baskets).collect())
    assert [row[:2] for row in actual] == list(zip(names, (weights > 0).sum(axis=0)))
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-8)


def test_bulk_order_partners_are_counted_without_materializing_pairs(
    spark, monkeypatch
):
    lookup_row_counts = []

    def lookup_spy(df, *keys):
        lookup = Lookup(df, *keys)
        lookup_row_counts.append(lookup.rows.count())
        return lookup

    monkeypatch.setattr("ovenbook.mining.pairs.Lookup", lookup_spy)
    # Bit i of a pizza's mask is set if order i contains that pizza.
    masks = {f"p{i}": i % 15 + 1 for i in range(600)}
    lines = [
        line(order_id, pizza=name)
        for name, mask in masks.items()
        for order_id in range(4)
        if mask >> order_id & 1
    ]
    order_baskets = Baskets.of(create_table_df(spark, "pizza_sales", lines))
    partner_counts_df = _count_partners_with_bulk(
        symmetrize_edges(order_baskets.ordinary_pairs()), order_baskets.bulk
    )

    expected = [
        (name, sum(bool(mask & other) for other in masks.values()) - 1)
        for name, mask in masks.items()
    ]
    assert_same_rows(partner_counts_df.groupBy("pizza_name").sum("partners"), expected)
    assert max(lookup_row_counts) <= len(masks)


def test_empty_input_returns_empty_centrality_and_menu(spark):
    baskets = Baskets.of(create_table_df(spark, "pizza_sales", []))
    assert (
        compute_basket_centrality(baskets).isEmpty()
        and select_short_menu(baskets).isEmpty()
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 10), Fraction(1, 2), Fraction(9, 10)]
)
def test_finds_all_similar_long_sets_for_every_signature_length(spark, threshold):
    rng = random.Random(6)
    sizes = [*range(14, 48), 60, 90, 124, 125, 126, 127, 200]
    sets = {
        f"s{size}-{extra}": set(rng.sample(range(size + extra), size))
        for size in sizes
        for extra in (1, 9)
    }
    sets_df = create_literal_df(
        spark,
        [(name, sorted(items)) for name, items in sets.items()],
        "name string, items array<int>",
    )
    expected = [
        (name, partner)
        for name, left_items in sets.items()
        for partner, right_items in sets.items()
        if name != partner
        and len(left_items & right_items) >= threshold * len(left_items | right_items)
    ]
    assert_same_rows(
        find_similar_sets(sets_df, threshold, best=1).select("name", "partner"),
        expected,
    )


def test_candidate_count_grows_subquadratically_with_long_recipe_count(spark):
    def count_candidates(recipe_count):
        rng = random.Random(recipe_count)
        recipes = [rng.sample(range(500), 16) for _ in range(recipe_count)]
        recipes += [[*items[1:], 500] for items in recipes[: recipe_count // 10]]
        sets_df = create_literal_df(
            spark,
            [(*row, 16) for row in enumerate(recipes)],
            "name int, items array<int>, size int",
        )
        return _find_long_set_candidates(sets_df, Fraction(1, 2)).count()

    assert count_candidates(2000) < 6 * count_candidates(500) < 1000
