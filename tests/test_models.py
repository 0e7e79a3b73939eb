"""Model tests: deterministic columns against SQL, fits against NumPy, and accuracy on holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenbook.models import addons, category_guess, forecasts, offers, prices, segments
from ovenbook.models.holdout import DEFAULT_CUTOFF
from ovenbook.models.linear_systems import solve_conjugate_gradient
from ovenbook.operators.menu import build_recipes
from ovenbook.sources.tables import read_table, read_tables
from ovenbook.statements import load_statement
from tests.compare import assert_matches_sql, assert_same_rows, query_duckdb
from tests.tables import create_table_df, line

FORECASTS = {
    forecasts.weekly_pizza_forecast: "weekly_actuals",
    forecasts.hourly_order_forecast: "hourly_actuals",
}


@pytest.mark.parametrize("model", FORECASTS)
def test_forecasts_are_valid_and_do_not_leak_holdout_data(spark, any_dir, model):
    sales = read_table(spark, any_dir, "pizza_sales")
    forecast = model(sales, DEFAULT_CUTOFF)
    actual_col = forecast.columns[2]
    predicted_col = forecast.columns[-1]
    assert_matches_sql(
        forecast.drop(predicted_col),
        any_dir,
        load_statement("ovenbook.models", FORECASTS[model]),
    )
    train_only_rows = (
        model(sales.filter("order_date < '2015-01-04'"), DEFAULT_CUTOFF)
        .drop(actual_col)
        .collect()
    )
    assert_same_rows(forecast.drop(actual_col), train_only_rows)
    assert all(0 <= row[predicted_col] < math.inf for row in train_only_rows)


def test_forecasts_beat_their_baselines(spark, realistic_dir, tmp_path):
    sales = read_table(spark, realistic_dir, "pizza_sales")
    for model, metric, power in zip(FORECASTS, ("units", "orders"), (1, 2)):
        scored = forecasts.save_forecast(
            model(sales, DEFAULT_CUTOFF), str(tmp_path / metric), metric, power
        )
        assert scored.model == pytest.approx(
            sum(abs(row[4] - row[2]) ** power for row in scored.rows.collect())
        )
        assert scored.model < 0.8 * scored.baseline


def test_ingredient_forecast_aggregates_usage_and_beats_baseline(spark, realistic_dir):
    rows = forecasts.run_ingredient_demand_forecast(spark, realistic_dir).collect()
    _, daily_usage = query_duckdb(
        realistic_dir, load_statement("ovenbook.reports", "ingredient_daily_usage")
    )
    weekly_usage = Counter()
    for day, ingredient, portions, _ in daily_usage:
        weekly_usage[
            ingredient, day - timedelta((day - DEFAULT_CUTOFF).days % 7)
        ] += portions
    assert all(row.actual_portions == weekly_usage[row[:2]] for row in rows)
    baseline_error, forecast_error = (
        sum(abs(row[column] - row.actual_portions) for row in rows) for column in (3, 4)
    )
    assert forecast_error < 0.9 * baseline_error


def test_forecasts_are_robust_to_an_outlier_day(spark, realistic_dir):
    sales = read_table(spark, realistic_dir, "pizza_sales")
    sales_with_outlier = sales.union(
        sales.withColumn("order_date", F.lit("2014-12-20"))
    )
    for model in FORECASTS:
        original_total, total_with_outlier = (
            sum(row[-1] for row in model(df, DEFAULT_CUTOFF).collect())
            for df in (sales, sales_with_outlier)
        )
        assert total_with_outlier == pytest.approx(original_total, rel=0.1)


def test_predicted_categories_are_training_labels(spark, any_dir):
    predictions = category_guess.run_category_from_ingredients(spark, any_dir)
    assert_matches_sql(
        predictions.drop("predicted_category"),
        any_dir,
        load_statement("ovenbook.models", "labelled_pizzas"),
    )
    rows = predictions.collect()
    labels = {row.known_category for row in rows if row.data_split == "train"}
    assert {row.predicted_category for row in rows} <= (labels or {None})


def test_saved_category_model_is_accurate_and_scores_unseen_menus(
    spark, realistic_dir, tmp_path
):
    rows = category_guess.run_category_from_ingredients(
        spark, realistic_dir, str(tmp_path)
    ).collect()
    assert (
        np.mean(
            [
                row.predicted_category == row.known_category
                for row in rows
                if row.data_split == "test"
            ]
        )
        > 0.75
    )
    menu = build_recipes(
        create_table_df(spark, "pizza_ingredients", [("new", ["moon cheese"])])
    )
    prediction = category_guess.predict_categories(
        menu, spark.read.parquet(str(tmp_path / "model"))
    ).first()
    label_counts = Counter(
        row.known_category for row in rows if row.data_split == "train"
    )
    assert label_counts[prediction.predicted_category] == max(label_counts.values())


def test_recipe_prices_solve_the_ridge_equations(spark, any_dir):
    _, pizzas = query_duckdb(
        any_dir, load_statement("ovenbook.models", "priced_recipes")
    )
    vocabulary = sorted({ingredient for *_, recipe in pizzas for ingredient in recipe})
    design = np.array(
        [
            [1, *(ingredient in recipe for ingredient in vocabulary)]
            for *_, recipe in pizzas
        ],
        dtype=float,
    )
    design = design.reshape(len(pizzas), len(vocabulary) + 1)
    penalty = np.diag([0] + [1] * len(vocabulary))
    weights = np.linalg.lstsq(
        design.T @ design + penalty, design.T @ [row[1] for row in pizzas]
    )[0]

    fit = prices.fit_recipe_prices(
        *read_tables(spark, any_dir, "pizza_sales", "pizza_ingredients")
    )
    assert_same_rows(
        fit.pizzas,
        [(*row[:2], fitted) for row, fitted in zip(pizzas, design @ weights)],
    )
    if pizzas:
        fitted_weights = dict(fit.weights.collect())
        assert [
            fitted_weights[ingredient] for ingredient in (None, *vocabulary)
        ] == pytest.approx(weights, abs=1e-8)


def test_recipe_prices_are_exact_with_large_ingredient_vocabulary(spark):
    rng = random.Random(1)
    menu = {
        f"p{i}": ["dough", *map(str, rng.sample(range(9000), 30))] for i in range(250)
    }
    usual_prices = np.array([rng.uniform(5, 20) for _ in menu])
    assert len({ingredient for recipe in menu.values() for ingredient in recipe}) > 4096
    kernel = np.array(
        [[len({*left} & {*right}) for left in menu.values()] for right in menu.values()]
    )
    bordered_matrix = np.block(
        [[kernel + np.eye(len(menu)), np.ones((len(menu), 1))], [np.ones(len(menu)), 0]]
    )
    residuals = np.linalg.solve(bordered_matrix, [*usual_prices, 0])[:-1]

    sales = create_table_df(
        spark,
        "pizza_sales",
        [line(pizza=name, price=price) for name, price in zip(menu, usual_prices)] * 3,
    )
    fit = prices.fit_recipe_prices(
        sales, create_table_df(spark, "pizza_ingredients", list(menu.items()))
    )
    assert_same_rows(fit.pizzas, zip(menu, usual_prices, usual_prices - residuals))
    assert ("dough", 0.0) in fit.weights.collect()


def test_solver_raises_when_it_does_not_converge():
    with pytest.raises(ArithmeticError):
        solve_conjugate_gradient(
            lambda x: x + np.roll(x, 1) * [3, -3], np.ones(2), np.ones(2), 1e-9
        )


def test_identical_recipes_get_the_mean_price(spark):
    sales = create_table_df(
        spark,
        "pizza_sales",
        [line(pizza="a", price=8.0), line(pizza="b", price=12.0)] * 3,
    )
    fit = prices.fit_recipe_prices(
        sales,
        create_table_df(spark, "pizza_ingredients", [("a", ["ham"]), ("b", ["Ham"])]),
    )
    assert_same_rows(fit.pizzas, [("a", 8.0, 10.0), ("b", 12.0, 10.0)])
    assert_same_rows(fit.weights, [(None, 10.0), ("ham", 0.0)])


@pytest.mark.parametrize("tables", ["realistic_dir", "awkward_dir"])
def test_segments_are_compact_and_numbered_by_size(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = segments.segment_orders(read_table(spark, data_dir, "pizza_sales"))
    assert_matches_sql(
        result.orders.drop("segment"),
        data_dir,
        load_statement("ovenbook.models", "timed_orders"),
    )

    orders = np.array(result.orders.drop("order_id").collect())
    points, labels = (
        np.column_stack([np.log(orders[:, :2]), orders[:, 2]]),
        orders[:, 3] - 1,
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) > 0.97
    assert ((points - centroids[labels]) ** 2).sum() < 0.3 * (points**2).sum()
    sizes = np.bincount(labels).tolist()
    assert (
        [row.size for row in sorted(result.segments.collect())]
        == sizes
        == sorted(sizes, reverse=True)
    )


@pytest.mark.parametrize("different", [0, 1, 3, 5, 6])
def test_few_near_identical_points_use_as_many_segments_as_possible(spark, different):
    times = ["00:00:00", "23:00:00", "23:00:01", "23:00:02", "23:00:03", "23:00:05"][
        :different
    ]
    sales = create_table_df(
        spark,
        "pizza_sales",
        [line(order_id, time=time) for order_id, time in enumerate(times * 2)],
    )
    assignments = {
        (row.second_of_day, row.segment)
        for row in segments.segment_orders(sales).orders.collect()
    }
    assert len(assignments) == different
    assert {segment for _, segment in assignments} == set(
        range(1, min(different, 5) + 1)
    )


def test_recommendations_are_complete_and_hit_counts_are_correct(
    spark, any_dir, realistic_dir, tmp_path
):
    _, baskets = query_duckdb(
        any_dir, load_statement("ovenbook.models", "split_baskets")
    )
    popularity = Counter(
        name for is_training, names in baskets if is_training for name in names
    )
    best_sellers = sorted(popularity, key=lambda name: (-popularity[name], name))[:6]
    baseline = {
        name: [other for other in best_sellers if other != name][:5]
        for name in popularity
    }

    def count_hits(recommendations):
        holdout = (names for is_training, names in baskets if not is_training)
        return sum(
            other in names
            for names in holdout
            for name in names
            for other in recommendations.get(name, [])
        )

    scored = addons.recommend_addons(
        read_table(spark, any_dir, "pizza_sales"), DEFAULT_CUTOFF, str(tmp_path)
    )
    model = defaultdict(list)
    for name, rank, recommendation in sorted(scored.rows.collect()):
        model[name].append(recommendation)
        assert rank == len(model[name]) and recommendation in popularity
    assert {
        name: len(set(others) - {name}) for name, others in model.items()
    } == dict.fromkeys(popularity, 5)
    assert (scored.model, scored.baseline) == (count_hits(model), count_hits(baseline))
    assert any_dir != realistic_dir or scored.model > 1.05 * scored.baseline


def test_recommendations_count_every_pair_in_oversized_orders(spark, tmp_path):
    rng = random.Random(1)
    names = [f"p{i:03d}" for i in range(150)]
    orders = [set(rng.choices(names, range(150, 0, -1), k=3)) for _ in range(200)]
    orders += [set(names[60:]), set(names[30:100]), set(names[::2])]
    popularity = Counter(name for order in orders for name in order)

    def get_top_addons(name):
        pair_counts = Counter(
            other for order in orders if name in order for other in order
        )
        scores = {
            other: pair_counts[other] + popularity[other] * (30 / len(orders))
            for other in popularity
            if other != name
        }
        return sorted(scores, key=lambda other: (-scores[other], other))[:5]

    sales = create_table_df(
        spark,
        "pizza_sales",
        [
            line(order_id, pizza=name)
            for order_id, order in enumerate(orders)
            for name in order
        ],
    )
    expected = [
        (name, rank, other)
        for name in popularity
        for rank, other in enumerate(get_top_addons(name), 1)
    ]
    assert_same_rows(
        addons.recommend_addons(sales, DEFAULT_CUTOFF, str(tmp_path)).rows, expected
    )


def test_recommendations_do_not_leak_holdout_data(spark, awkward_dir, tmp_path):
    sales = read_table(spark, awkward_dir, "pizza_sales")
    with_holdout = addons.recommend_addons(sales, DEFAULT_CUTOFF, str(tmp_path / "all"))
    train_only = addons.recommend_addons(
        sales.filter("order_date < '2015-01-04'"),
        DEFAULT_CUTOFF,
        str(tmp_path / "early"),
    )
    assert_same_rows(with_holdout.rows, train_only.rows)


@pytest.mark.parametrize(
    ("loser", "from_category", "from_others"),
    [(None, 0, 0), ("peer", 70 * 12, 0), ("other", 0, 70 * 20)],
)
def test_detects_synthetic_offer_and_estimates_cannibalization(
    spark, loser, from_category, from_others
):
    start = date(2014, 3, 1)
    lines = [line(day=None), line(pizza=None)]
    for offset in range(91):
        units = {"promoted": 50, "peer": 200, "other": 4000}
        price = {"promoted": 10.0, "peer": 12.0 if offset < 80 else 9.0, "other": 20.0}
        if 42 <= offset < 49:
            units["promoted"], price["promoted"] = 60, 9.0
            if loser:
                units[loser] -= 10
        day = (start + timedelta(offset)).isoformat()
        lines += [
            line(1, day, None, name, quantity, price[name])
            for name in units
            for quantity in (1, units[name] - 1)
        ]
    categories = create_table_df(
        spark, "pizza_categories", [("promoted", "meat"), ("peer", "meat")]
    )

    (offer,) = offers.estimate_offer_uplift(
        create_table_df(spark, "pizza_sales", lines), categories
    ).collect()
    assert offer[:5] == (
        "promoted",
        start + timedelta(42),
        start + timedelta(48),
        10.0,
        9.0,
    )
    gross_uplift = 7 * (60 * 9 - 50 * 10)
    expected = (
        gross_uplift,
        from_category,
        from_others,
        gross_uplift - from_category - from_others,
    )
    assert offer[-4:] == pytest.approx(expected, abs=30)


def test_temporary_discounts_of_any_duration_and_depth_are_offers(spark):
    discounts = {
        "weekend": [5.0] * 2,
        "slight": [9.6] * 7,
        "long": [8.0] * 22,
        "longer": [8.0] * 28,
        "twice": [9.0, 8.0],
    }
    daily_prices = {
        name: [10.0] * 5 + discounted + [10.0] * 5
        for name, discounted in discounts.items()
    }
    daily_prices |= {
        "then_dearer": [10.0, 9.0, 11.0],
        "lasting": [10.0, 9.0, 9.0],
        "rising": [9.0, 10.0, 11.0],
    }
    lines = [
        line(
            day=(date(2014, 3, 1) + timedelta(offset)).isoformat(),
            pizza=name,
            price=price,
        )
        for name, series in daily_prices.items()
        for offset, price in enumerate(series)
    ]
    result = offers.estimate_offer_uplift(
        create_table_df(spark, "pizza_sales", lines * 2),
        create_table_df(spark, "pizza_categories", []),
    )
    expected_offers = [
        ("weekend", 0.5, 2),
        ("slight", 0.04, 7),
        ("long", 0.2, 22),
        ("longer", 0.2, 28),
    ]
    expected_offers += [("twice", 0.1, 1), ("twice", 0.2, 1), ("then_dearer", 0.1, 1)]
    expected = [(name, depth, days, 2 * days) for name, depth, days in expected_offers]
    assert_same_rows(
        result.select("pizza_name", "depth", "priced_days", "line_count"), expected
    )


def test_offer_net_uplift_is_finite(spark, any_dir):
    assert all(
        math.isfinite(row.net_uplift)
        for row in offers.run_offer_uplift(spark, any_dir).collect()
    )
