"""Market basket operators. A basket is the set of distinct pizzas in an order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.columns import total
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import filter_sold_lines
from ovenbook.operators.links import symmetrize_edges
from ovenbook.operators.ranks import top_n_per_group
from ovenbook.operators.spreading import repartition_by_keys
from ovenbook.sources.scratch import checkpoint, checkpoint_with_metrics

# Orders with more distinct pizzas than this are never collected into a single row.
BULK_SIZE = 64
PAIR_KEYS = ("pizza_name", "partner")


def basket_lines(sales: DataFrame) -> DataFrame:
    """Return ``order_id, pizza_name`` for each sold line that belongs to a basket, without deduplicating."""
    return filter_sold_lines(sales, "order_id", "pizza_name").select(
        "order_id", "pizza_name"
    )


@dataclass(frozen=True)
class Baskets:
    """The baskets in a sales dataset, split by size into two representations, with their total ``count``.

    ``ordinary`` has one row per distinct basket, with its sorted ``pizza_names`` and number of ``orders``.
    ``bulk`` has one ``order_id, pizza_name, size`` row per pizza in each oversized order (e.g. a point-of-sale
    placeholder order ID), or is ``None`` if there are no oversized orders.
    """

    ordinary: DataFrame
    bulk: DataFrame | None
    count: int

    @classmethod
    def of(cls, sales: DataFrame, bulk_size: int = BULK_SIZE) -> "Baskets":
        lines = basket_lines(sales)
        bulk = None
        bulk_count = 0
        large_orders = (
            lines.groupBy("order_id").count().filter(F.col("count") > bulk_size)
        )
        bulk_candidates = Lookup(large_orders, "order_id")
        if not bulk_candidates.is_empty:
            items = checkpoint(bulk_candidates.join(lines, "semi").distinct())
            sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
            oversized = Lookup(sizes.filter(F.col("size") > bulk_size), "order_id")
            if not oversized.is_empty:
                bulk = checkpoint(oversized.join(items, "inner"))
                bulk_count = oversized.rows.count()
                lines = oversized.join(lines, "anti")
        orders = lines.groupBy("order_id").agg(
            F.sort_array(F.collect_set("pizza_name")).alias("pizza_names")
        )
        ordinary, metrics = checkpoint_with_metrics(
            orders.groupBy("pizza_names").agg(F.count("*").alias("orders")),
            orders=total("orders"),
        )
        return cls(ordinary, bulk, metrics["orders"] + bulk_count)

    def pizza_counts(self, without: tuple[str, ...] = ()) -> DataFrame:
        """Count baskets per pizza as ``pizza_name, orders``, excluding baskets with any pizza in ``without``."""
        excluded_pizzas = F.lit(list(without)).cast("array<string>")
        filtered = self.ordinary.filter(
            ~F.arrays_overlap("pizza_names", excluded_pizzas)
        )
        items = filtered.select(F.explode("pizza_names").alias("pizza_name"), "orders")
        if self.bulk is not None:
            excluded_orders = self.bulk.filter(
                F.array_contains(excluded_pizzas, F.col("pizza_name"))
            ).select("order_id")
            filtered = Lookup(excluded_orders.distinct(), "order_id").join(
                self.bulk, "anti"
            )
            items = items.union(filtered.select("pizza_name", F.lit(1)))
        return items.groupBy("pizza_name").agg(F.sum("orders").alias("orders"))

    def reduced_to(self, pizzas: Lookup) -> DataFrame:
        """Return ``pizza_names, orders`` for multi-item baskets, keeping only the items in ``pizzas``."""
        indexed = self.ordinary.filter(F.size("pizza_names") > 1).withColumn(
            "number", F.monotonically_increasing_id()
        )
        items = indexed.select(
            "number", F.explode("pizza_names").alias("pizza_name"), "orders"
        )
        if self.bulk is not None:
            items = items.unionByName(
                self.bulk.withColumn("orders", F.lit(1)), allowMissingColumns=True
            )
        baskets = pizzas.join(items, "semi").groupBy(*items.drop("pizza_name").columns)
        names = F.sort_array(F.collect_list("pizza_name")).alias("pizza_names")
        return baskets.agg(names).select("pizza_names", "orders")

    def ordinary_pairs(self) -> DataFrame:
        """Count pairs in ordinary baskets as ``pizza_name, partner, orders``, with ``pizza_name < partner``.

        Each distinct basket is exploded once, without a join, and the size limit bounds its number of pairs.
        """
        items = self.ordinary.select(
            "*", F.posexplode("pizza_names").alias("index", "pizza_name")
        )
        subsequent_items = F.slice(
            "pizza_names", F.col("index") + 2, F.size("pizza_names")
        )
        return _sum_pair_counts(
            items.withColumn("partner", F.explode(subsequent_items))
        )

    def pair_counts(self, min_orders: int) -> DataFrame:
        """Return ``pizza_name, partner, orders`` for pairs in at least ``min_orders`` baskets of any size."""
        return self.pairs_beyond_largest(min_orders - 1, min_orders)

    def pairs_beyond_largest(self, num_largest: int, min_orders: int = 1) -> DataFrame:
        """Return ``pair_counts``, excluding pairs found only in either pizza's ``num_largest`` largest bulk orders."""
        pairs = self.ordinary_pairs()
        if self.bulk is not None:
            pairs = _with_bulk_orders(pairs, self.bulk, num_largest)
        return checkpoint(pairs.filter(F.col("orders") >= min_orders))


def _with_bulk_orders(pairs: DataFrame, bulk: DataFrame, num_largest: int) -> DataFrame:
    """Add bulk orders to the pair counts. Counts are exact for pairs in more than ``num_largest`` bulk orders.

    Each pizza's ``num_largest`` largest orders are never expanded, only probed for candidate pairs found elsewhere.
    """
    order_by = [F.desc("size"), F.asc("order_id")]
    largest_orders = top_n_per_group(bulk, ["pizza_name"], order_by, num_largest)
    largest_orders = Lookup(
        largest_orders.select("pizza_name", "order_id"), "pizza_name"
    )
    remaining = bulk.join(largest_orders.rows, ["order_id", "pizza_name"], "anti")
    remaining_pairs = Lookup(as_partners(remaining), "order_id").join(
        repartition_by_keys(remaining, "order_id", "pizza_name"), "inner"
    )
    remaining_pairs = remaining_pairs.filter(
        F.col("pizza_name") < F.col("partner")
    ).select(*PAIR_KEYS, F.lit(1))
    candidate_pairs = checkpoint(_sum_pair_counts(pairs.union(remaining_pairs)))

    probes = largest_orders.join(symmetrize_edges(candidate_pairs), "inner")
    matches = Lookup(as_partners(bulk), "order_id", "partner").join(probes, "semi")
    matched_pairs = matches.select(
        F.least(*PAIR_KEYS), F.greatest(*PAIR_KEYS), "order_id"
    ).distinct()
    return _sum_pair_counts(
        candidate_pairs.union(matched_pairs.withColumn("order_id", F.lit(1)))
    )


def as_partners(items: DataFrame) -> DataFrame:
    """Select basket items as ``order_id, partner`` for the other side of a self-join."""
    return items.select("order_id", F.col("pizza_name").alias("partner"))


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_KEYS).agg(F.sum("orders").alias("orders"))
