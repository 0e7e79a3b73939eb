"""Mine pizza itemsets as candidates for deals or a shorter menu."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import total
from ovenbook.functions.fingerprints import set_fingerprint
from ovenbook.operators.baskets import Baskets, basket_lines
from ovenbook.operators.joins import Lookup
from ovenbook.sources.literals import create_literal_df
from ovenbook.sources.scratch import Workspace, materialize_with_metrics
from ovenbook.sources.tables import read_table

_STEPS_SCHEMA = "step_no int, pizza_name string, new_orders bigint, reached_orders bigint, reached_share double"


def find_frequent_bundles(
    baskets: Baskets, support_denominator: int = 2000, min_orders: int = 5
) -> DataFrame:
    """Find all frequent itemsets of two or more pizzas.

    An itemset is frequent if its support is at least ``1 / support_denominator`` and it occurs in at least
    ``min_orders`` baskets. Each pass extends the frequent itemsets by one pizza, in name order. Each intermediate
    row holds an itemset and the suffix (``rest``) of a basket containing it; baskets with the same suffix share a row.
    """
    min_count = max(min_orders, -(-baskets.count // support_denominator))
    # Only frequent pizzas can be in a bundle.
    frequent_pizzas = Lookup(
        baskets.pizza_counts().filter(F.col("orders") >= min_count).drop("orders"),
        "pizza_name",
    )
    candidates = (
        baskets.reduced_to(frequent_pizzas)
        .toDF("rest", "orders")
        .filter(F.size("rest") > 1)
    )
    candidates = _extend_itemsets(
        _merged(candidates.withColumn("pizza_names", F.array()))
    )
    frequent_levels = []
    with Workspace(candidates.sparkSession) as workspace:
        while not (frequent_levels and frequent_levels[-1].is_empty):
            candidates = _extend_itemsets(workspace.table(_merged(candidates)))
            counts = candidates.groupBy("pizza_names").agg(
                F.sum("orders").alias("order_count")
            )
            frequent_levels.append(
                Lookup(counts.filter(F.col("order_count") >= min_count), "pizza_names")
            )
            candidates = frequent_levels[-1].join(candidates, "semi")
    return reduce(DataFrame.union, (level.rows for level in frequent_levels)).select(
        "pizza_names",
        F.size("pizza_names").alias("bundle_size"),
        "order_count",
        (F.col("order_count") / baskets.count).alias("support"),
    )


def _merged(itemsets: DataFrame) -> DataFrame:
    extendable = itemsets.filter(F.size("rest") > 0)
    return extendable.groupBy("pizza_names", "rest").agg(
        F.sum("orders").alias("orders")
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.select("*", F.posexplode("rest").alias("index", "added")).select(
        F.array_append("pizza_names", F.col("added")).alias("pizza_names"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "orders",
    )


def find_popular_baskets(sales: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Find whole baskets that make up at least ``1 / support_denominator`` of orders, with their ``order_estimate``.

    Baskets are counted by fingerprint to avoid building item lists for the long tail. The pizza names of each
    popular basket are then read from one representative order.
    """
    lines = basket_lines(sales)
    orders = (
        lines.distinct()
        .groupBy("order_id")
        .agg(set_fingerprint("pizza_name").alias("basket"))
    )
    counts = orders.groupBy("basket").agg(
        F.min("order_id").alias("order_id"), F.count("*").alias("order_estimate")
    )
    counts, metrics = materialize_with_metrics(
        counts.drop("basket"), baskets=total("order_estimate")
    )
    representatives = Lookup(
        counts.filter(
            F.col("order_estimate") * support_denominator >= metrics["baskets"]
        ),
        "order_id",
    )
    return (
        representatives.join(lines, "inner")
        .groupBy("order_id", "order_estimate")
        .agg(F.sort_array(F.collect_set("pizza_name")).alias("pizza_names"))
        .select("pizza_names", "order_estimate")
    )


def select_short_menu(baskets: Baskets, size: int = 10) -> DataFrame:
    """Select pizzas by greedy maximum coverage: each step picks the pizza in the most uncovered baskets."""
    selected, steps, covered = (), [], 0
    while len(selected) < size and covered < baskets.count:
        pizza, newly_covered = (
            baskets.pizza_counts(without=selected)
            .orderBy(F.desc("orders"), "pizza_name")
            .first()
        )
        selected = (*selected, pizza)
        covered = covered + newly_covered
        steps.append(
            (len(selected), pizza, newly_covered, covered, covered / baskets.count)
        )
    return create_literal_df(baskets.ordinary.sparkSession, steps, _STEPS_SCHEMA)


def run_frequent_pizza_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of pizzas that are often ordered together, as candidates for deals."""
    return find_frequent_bundles(Baskets.of(read_table(spark, data_dir, "pizza_sales")))


def run_approx_popular_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common whole baskets among a long tail of rare ones."""
    return find_popular_baskets(read_table(spark, data_dir, "pizza_sales"))


def run_short_menu_selection(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Greedily select a short menu to cover as many orders as possible."""
    return select_short_menu(
        Baskets.of(read_table(spark, data_dir, "pizza_sales")), size
    )
