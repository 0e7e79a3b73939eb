"""Model the sales and menu as a star schema for reporting tools, with stable surrogate keys for pizzas."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.concurrency import run_concurrently
from ovenbook.functions.dates import real_day
from ovenbook.functions.money import line_total
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import filter_sold_lines
from ovenbook.operators.menu import build_category_lookup, build_recipes
from ovenbook.operators.sequences import with_skew_safe_window
from ovenbook.schemas import STAGED_TABLES
from ovenbook.sources.literals import create_literal_df
from ovenbook.sources.parquet import overwrite_dataset
from ovenbook.sources.partitioned import PartitionedDataset
from ovenbook.sources.scratch import checkpoint, scratch_path
from ovenbook.sources.tables import read_tables

_FACTS_SCHEMA = (
    "order_id bigint, date_key int, pizza_key bigint, quantity int, total_price double"
)


class StarSchema:
    """The ``facts`` table, ``pizzas`` and ``calendar`` dimensions and ``pizza_ingredients`` bridge under a root path.

    Key 0 is the unknown member, used for null names and invalid dates. The ``pizza_keys`` mapping is append-only.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        def create_dataset(name: str, schema: str) -> PartitionedDataset:
            return PartitionedDataset(
                spark, f"{root}/{name}", f"{schema}, load_no int", "load_no"
            )

        self._spark, self._root = spark, root
        self._keys = create_dataset("pizza_keys", "pizza_name string, pizza_key bigint")
        self._calendar = create_dataset(
            "calendar", "date_key int, day date, day_of_week int"
        )
        self._facts = create_dataset("facts", _FACTS_SCHEMA)

    def load(
        self,
        load_no: int,
        sales: DataFrame,
        categories: DataFrame,
        ingredients: DataFrame,
    ) -> None:
        """Overwrite the fact partition for ``load_no`` with the sold lines.

        Dimensions are written first, so an interrupted load leaves no orphaned facts and is safe to retry.
        """
        lines = filter_sold_lines(sales)
        names = (
            lines.select("pizza_name")
            .union(categories.select("pizza_name"))
            .union(ingredients.select("pizza_name"))
        )
        run_concurrently(
            self._spark,
            lambda: self._add_keys(names, load_no),
            lambda: self._add_days(lines, load_no),
        )
        keys = Lookup(self._keys.read().drop("load_no"), "pizza_name")
        self._describe_pizzas(keys.rows, categories, ingredients)
        facts = keys.join(lines).select(
            "order_id", _date_key(), F.zeroifnull("pizza_key"), "quantity", line_total()
        )
        self._facts.replace(
            facts.withColumn("load_no", F.lit(load_no)).toDF(
                *self._facts.read().columns
            ),
            [load_no],
        )

    def read(self) -> DataFrame:
        """Return the facts joined with their dimension attributes."""
        pizza_dim = Lookup(
            self._spark.read.parquet(f"{self._root}/pizzas"), "pizza_key"
        )
        date_dim = Lookup(self._calendar.read().drop("load_no"), "date_key")
        return pizza_dim.join(date_dim.join(self._facts.read())).select(
            *("order_id", "date_key", "day_of_week"),
            *("pizza_key", "pizza_name", "category", "ingredient_count"),
            *("quantity", "total_price"),
        )

    def _add_keys(self, names: DataFrame, load_no: int) -> None:
        self._keys.recover()
        (max_key,) = self._keys.read().agg(F.zeroifnull(F.max("pizza_key"))).first()
        new_names = (
            names.dropna().distinct().join(self._keys.read(), "pizza_name", "anti")
        )
        numbered = with_skew_safe_window(
            new_names, [], ["pizza_name"], totals={"pizza_key": F.lit(1)}
        )
        _append_atomically(
            self._keys,
            numbered.withColumn("pizza_key", F.col("pizza_key") + max_key),
            load_no,
        )

    def _add_days(self, lines: DataFrame, load_no: int) -> None:
        self._calendar.recover()
        dates = (
            lines.select("order_date")
            .distinct()
            .union(create_literal_df(self._spark, [(None,)], "order_date string"))
        )
        day = real_day(F.col("order_date"))
        days = (
            dates.select(_date_key(), day, F.dayofweek(day))
            .toDF("date_key", "day", "day_of_week")
            .distinct()
        )
        _append_atomically(
            self._calendar,
            days.join(self._calendar.read(), "date_key", "anti"),
            load_no,
        )

    def _describe_pizzas(
        self, keys: DataFrame, categories: DataFrame, ingredients: DataFrame
    ) -> None:
        keys = keys.union(
            create_literal_df(
                self._spark, [(None, 0)], "pizza_name string, pizza_key bigint"
            )
        )
        pizzas = checkpoint(
            build_category_lookup(categories)
            .join(keys)
            .join(build_recipes(ingredients), "pizza_name", "left")
        )
        ingredient_count = F.zeroifnull(F.array_size("recipe")).alias(
            "ingredient_count"
        )
        bridge = pizzas.select("pizza_key", F.explode("recipe").alias("ingredient"))
        run_concurrently(
            self._spark,
            lambda: overwrite_dataset(
                pizzas.select("pizza_key", "pizza_name", "category", ingredient_count),
                f"{self._root}/pizzas",
            ),
            lambda: overwrite_dataset(bridge, f"{self._root}/pizza_ingredients"),
        )


def _date_key() -> Column:
    is_valid_date = real_day(F.col("order_date")).isNotNull()
    return F.when(
        is_valid_date, F.replace("order_date", F.lit("-")).try_cast("int")
    ).otherwise(0)


def _append_atomically(
    dataset: PartitionedDataset, df: DataFrame, load_no: int
) -> None:
    """Append rows to a load's partition atomically, so an interruption cannot leave a partial write."""
    dataset.rewrite(
        dataset.read([load_no]).unionByName(df.withColumn("load_no", F.lit(load_no))),
        [load_no],
    )


def run_sales_star_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2015, 1, 1),
) -> DataFrame:
    """Load the lines dated before ``cutoff``, then the rest, into the star schema and return the denormalized facts."""
    sales, *menu_tables = read_tables(spark, data_dir, *STAGED_TABLES)
    star_schema = StarSchema(spark, output or scratch_path(spark, "star"))
    is_before_cutoff = (real_day(F.col("order_date")) < cutoff).eqNullSafe(True)
    star_schema.load(1, sales.filter(is_before_cutoff), *menu_tables)
    star_schema.load(2, sales.filter(~is_before_cutoff), *menu_tables)
    return star_schema.read()
