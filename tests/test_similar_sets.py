"""Tests that similarity search over small sets finds the top matches at a cost linear in the number of sets."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ovenbook.operators.similar_sets import find_similar_sets
from ovenbook.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.costs import collect_execution_metrics
from tests.tables import settings

HALF = Fraction(1, 2)


def test_subsets_are_shuffled_only_once(spark, as_if_large, monkeypatch):
    # As with real data, hot subset detection uses far fewer buckets than there are subsets.
    monkeypatch.setattr("ovenbook.operators.key_shares._MIN_BUCKETS", 256)
    rng = random.Random(1)
    item_lists = [rng.sample(range(500), 10) for _ in range(100)] + [[0]]
    item_lists.append([*item_lists[0][1:], 500])
    sets_df = create_literal_df(
        spark, enumerate(item_lists), "name int, items array<int>"
    )
    subsets_per_set = 638
    metrics = collect_execution_metrics(
        spark, lambda: find_similar_sets(sets_df, HALF, best=5).collect()
    )
    assert sum(metrics.rows_sent) < 1.3 * subsets_per_set * len(item_lists)


@pytest.mark.parametrize("smallest", [1, 6])
def test_returns_only_top_matches_when_connected_is_false(spark, smallest):
    rng = random.Random(smallest)
    sets = {
        f"s{i}": set(rng.sample(range(14), rng.randint(smallest, 9)))
        for i in range(150)
    }
    expected = []
    for name, left in sets.items():
        candidates = [
            (name, other, len(left & right), len(left & right) / len(left | right))
            for other, right in sets.items()
        ]
        matches = [row for row in candidates if row[1] != name and row[3] >= HALF]
        expected += sorted(matches, key=lambda row: (-row[3], row[1]))[:3]
    sets_df = create_literal_df(
        spark,
        [(name, sorted(items)) for name, items in sets.items()],
        "name string, items array<int>",
    )
    assert_same_rows(
        find_similar_sets(sets_df, HALF, best=3, connected=False), expected
    )


def test_subset_shared_by_all_sets_is_spread_across_tasks(spark):
    set_count = 3000
    sets_df = spark.range(set_count).select(
        F.col("id").alias("name"), F.array(F.lit(-1), F.lit(-2), "id").alias("items")
    )
    expected = [(name, int(name == 0), 2, 0.5) for name in range(set_count)]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        metrics = collect_execution_metrics(
            spark,
            lambda: assert_same_rows(
                find_similar_sets(sets_df, HALF, best=1, connected=False), expected
            ),
        )
    assert max(metrics.rows_received) < set_count
