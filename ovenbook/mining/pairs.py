"""Pizza pair affinity and centrality in the co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.fingerprints import set_fingerprint
from ovenbook.operators.baskets import Baskets
from ovenbook.operators.joins import Lookup
from ovenbook.operators.links import symmetrize_edges
from ovenbook.operators.pagerank import pagerank
from ovenbook.operators.spreading import repartition_by_keys
from ovenbook.sources.scratch import checkpoint
from ovenbook.sources.tables import read_table


def compute_pair_affinity(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for every pair of pizzas that occurs in at least ``min_orders`` baskets."""
    popularity = Lookup(baskets.pizza_counts(), "pizza_name")
    pairs = baskets.pair_counts(min_orders).toDF("pizza_a", "pizza_b", "pair_orders")
    for side in "ab":
        pairs = popularity.renamed(
            pizza_name=f"pizza_{side}", orders=f"orders_{side}"
        ).join(pairs)
    pair_orders = F.col("pair_orders")
    orders_a = F.col("orders_a")
    orders_b = F.col("orders_b")
    return pairs.select(
        "pizza_a",
        "pizza_b",
        pair_orders,
        (pair_orders / orders_a).alias("confidence_ab"),
        (pair_orders / orders_b).alias("confidence_ba"),
        (
            pair_orders * float(baskets.count) / (orders_a.cast("double") * orders_b)
        ).alias("lift"),
    )


def compute_basket_centrality(baskets: Baskets) -> DataFrame:
    """Compute each pizza's degree (``partner_count``) and PageRank in the basket co-occurrence graph."""
    pairs = symmetrize_edges(checkpoint(baskets.ordinary_pairs()))
    edges = pairs.toDF("source", "target", "weight")
    if baskets.bulk is None:
        scores = pagerank(edges)
        partners = pairs.withColumn("partners", F.lit(1))
    else:
        cliques = baskets.bulk.withColumnsRenamed(
            {"order_id": "clique", "pizza_name": "member"}
        )
        scores = pagerank(edges, cliques)
        partners = _count_partners_with_bulk(pairs, baskets.bulk)
    counts = partners.groupBy("pizza_name").agg(
        F.sum("partners").alias("partner_count")
    )
    return counts.join(scores.withColumnRenamed("name", "pizza_name"), "pizza_name")


def _count_partners_with_bulk(pairs: DataFrame, bulk: DataFrame) -> DataFrame:
    """Return partial counts (``partners``) that sum to each pizza's number of distinct partners.

    Partners in a pizza's largest bulk order are counted from that order's size. Other bulk partners are counted by
    group (``circle``): the pizzas that occur in exactly the same bulk orders. Joining groups to groups avoids
    enumerating the pizza pairs in those orders.
    """
    largest_order = F.max(F.struct("size", "order_id")).alias("largest")
    profiles = bulk.groupBy("pizza_name").agg(
        set_fingerprint("order_id").alias("circle"), largest_order
    )
    profiles = Lookup(profiles, "pizza_name")
    groups = checkpoint(
        profiles.join(bulk).groupBy("order_id", "circle", "largest").count()
    )
    membership = Lookup(
        groups.select("order_id", F.col("circle").alias("other"), "count"),
        "order_id",
        "other",
    )

    def exclude_largest_order(df: DataFrame) -> DataFrame:
        return membership.join(
            df.withColumn("order_id", F.col("largest.order_id")), "anti"
        )

    other_orders = groups.filter(F.col("order_id") != F.col("largest.order_id")).drop(
        "count"
    )
    group_pairs = Lookup(membership.rows, "order_id").join(
        repartition_by_keys(other_orders, "circle", "order_id"), "inner"
    )
    extra_groups = Lookup(
        exclude_largest_order(group_pairs)
        .select("circle", "other", "count")
        .distinct(),
        "circle",
        "other",
    )

    extra_counts = Lookup(
        extra_groups.rows.groupBy("circle").agg(F.sum("count").alias("count")), "circle"
    ).join(profiles.rows)
    bulk_counts = extra_counts.select(
        "pizza_name",
        (F.col("largest.size") - 1 + F.zeroifnull("count")).alias("partners"),
    )
    partner_profiles = profiles.renamed(
        pizza_name="partner", circle="other", largest="their_largest"
    )
    enriched_pairs = partner_profiles.join(profiles.join(pairs))
    non_bulk_pairs = extra_groups.join(exclude_largest_order(enriched_pairs), "anti")
    return bulk_counts.union(non_bulk_pairs.select("pizza_name", F.lit(1)))


def run_pizza_pair_affinity(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Show which pizzas are ordered together, with confidence and lift."""
    return compute_pair_affinity(
        Baskets.of(read_table(spark, data_dir, "pizza_sales")), min_orders
    )


def run_pizza_basket_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pizza's centrality in the co-occurrence graph to identify core menu items."""
    return compute_basket_centrality(
        Baskets.of(read_table(spark, data_dir, "pizza_sales"))
    )
