"""Operator tests: correctness against brute-force references, and handling of skewed keys."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ovenbook.operators.components import with_components
from ovenbook.operators.day_ranges import sum_over_date_ranges
from ovenbook.operators.joins import BROADCAST_SETTING, Lookup
from ovenbook.operators.ranks import nearest_rank, get_values_at_ranks
from ovenbook.operators.sequences import (
    WINDOW_SETTING,
    with_skew_safe_window,
    split_skewed_keys,
)
from ovenbook.operators.spelling import find_nearest_words
from ovenbook.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.tables import settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 50)
    return spark.range(3000, numPartitions=12).select(key.alias("key"), "id")


def count_matching_partitions(df, condition):
    return (
        df.withColumn("task", F.spark_partition_id())
        .filter(condition)
        .select("task")
        .distinct()
        .count()
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_lookup_matches_plain_join(spark, as_if_large, skewed, how):
    lookup_df = create_literal_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
        "key bigint, name string",
    )
    assert_same_rows(
        Lookup(lookup_df, "key").join(skewed, how), skewed.join(lookup_df, "key", how)
    )


def test_large_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, as_if_large, skewed
):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = Lookup(spark.range(50).toDF("key"), "key").join(skewed)
        assert count_matching_partitions(joined, F.col("key") == 0) >= 4
        assert count_matching_partitions(joined, F.col("key").isNull()) >= 4


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_lookup_joins_hot_keys_without_shuffle(spark, how, capsys):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    fact_df = spark.range(6000).select(key.alias("key"), "id")
    lookup_df = spark.range(3000).select(
        F.floor(F.col("id") / 2).alias("key"), F.col("id").alias("number")
    )
    with settings(spark, {BROADCAST_SETTING: "1000"}):
        joined = Lookup(lookup_df, "key").join(fact_df, how)
    joined.explain()
    assert "Union" in capsys.readouterr().out
    assert_same_rows(joined, fact_df.join(lookup_df, "key", how))


def test_lookup_size_is_measured_uncompressed(spark):
    compressible_df = spark.range(100).withColumn(
        "texts", F.array_repeat(F.repeat(F.lit("x"), 100), 100)
    )
    with settings(spark, {BROADCAST_SETTING: "1000000"}):
        assert Lookup(compressible_df.select("id"), "id").is_small
        assert not Lookup(compressible_df, "id").is_small


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_skew_safe_window_matches_plain_window(as_if_large, skewed, keys):
    sparse_col = F.when(F.col("id") % 1400 == 3, F.col("id"))
    result = with_skew_safe_window(
        skewed,
        keys,
        [-F.col("id")],
        totals={"total": F.col("id")},
        previous={"last": sparse_col},
    )
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        result,
        skewed.select(
            "*", F.sum("id").over(window), F.last(sparse_col, True).over(preceding)
        ),
    )
    assert (
        count_matching_partitions(result, (F.col("key") == 0) & (F.col("total") > 0))
        > 1
    )


def test_window_over_many_unskewed_keys_shuffles_once(spark, skewed, capsys):
    with settings(spark, {WINDOW_SETTING: "100"}):
        with_skew_safe_window(
            skewed.filter("key > 0"), ["key"], ["id"], totals={"total": F.col("id")}
        ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_splits_skewed_keys_and_treats_null_as_a_key(spark, skewed):
    with settings(spark, {WINDOW_SETTING: "100"}):
        unskewed_df, hot_keys_df = split_skewed_keys(skewed, ["key"])
    assert_same_rows(unskewed_df, skewed.filter("key > 0"))
    assert_same_rows(hot_keys_df, skewed.filter("key = 0 OR key IS NULL"))


def test_values_at_ranks_match_full_sort(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.uniform(-5, 5) for _ in range(501)],
        "dense": [1000 + rng.randrange(20) / 100 for _ in range(400)],
        "single": [0.0],
    }
    rows = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    percentiles = (1, 50, 95, 100)
    result = get_values_at_ranks(
        create_literal_df(spark, rows, "key string, value double, count bigint"),
        ["key"],
        {f"p{percentile}": nearest_rank(percentile) for percentile in percentiles},
    )
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[(len(values) * percentile - 1) // 100]
                for percentile in percentiles
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result, expected)


def test_date_range_sums_count_each_day_once(spark):
    daily_values = {
        date(1969, 12, 14) + timedelta(offset): 2**offset for offset in range(40)
    }
    bounds = [date.min, *daily_values, date.max]
    ranges = [
        (start, end) for start in bounds[:-1] for end in bounds[1:] if start <= end
    ]
    result = sum_over_date_ranges(
        create_literal_df(spark, ranges, "start_date date, end_date date"),
        create_literal_df(spark, daily_values.items(), "order_day date, figure bigint"),
        [],
        "figure",
    )
    expected = [
        (
            start,
            end,
            sum(daily_values[day] for day in daily_values if start <= day <= end),
        )
        for start, end in ranges
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_connected_components_of_chain_star_and_isolated_node(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("ovenbook.operators.components._LINKS_PER_TASK", links_per_task)
    edges = [(node, node + 1) for node in range(199)] + [
        (299, node) for node in range(200, 300)
    ]
    labelled = with_components(
        spark.range(301), "id", create_literal_df(spark, edges, "a bigint, b bigint")
    )
    component_stats = (
        labelled.groupBy("component")
        .agg(F.min("id"), F.max("id"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(component_stats, [(0, 199, 200), (200, 299, 100), (300, 300, 1)])


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_finds_nearest_word_within_edit_distance_two(spark):
    rng, alphabet = random.Random(2), "abé🍕"
    vocabulary = {
        "".join(rng.choices(alphabet, k=size))
        for size in [*range(24), *range(5, 12), 90]
    }

    def add_typos(word):
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "", *alphabet])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    words = {add_typos(word) for word in sorted(vocabulary) for _ in range(60)}
    nearest = {
        word: min(
            (
                (edit_distance(word, entry), entry)
                for entry in vocabulary
                if abs(len(entry) - len(word)) <= 4
            )
        )
        for word in words
    }
    result = find_nearest_words(
        create_literal_df(spark, [(word,) for word in words], "word string"),
        create_literal_df(
            spark, [(word, word) for word in vocabulary], "word string, label string"
        ),
    )
    assert_same_rows(
        result, [(word, *match) for word, match in nearest.items() if match[0] <= 2]
    )
