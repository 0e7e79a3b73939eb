from ovenbook.reports.pizzas import launch_cohorts
from ovenbook.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.costs import collect_execution_metrics, generate_sales_lines
from tests.tables import settings, write_tables


def test_sales_are_aggregated_before_join_when_menu_size_is_underestimated(
    spark, tmp_path
):
    # The file is below the broadcast threshold on disk, but the uncompressed names far exceed it.
    menu = [("funghi", "classic")] * 2 + [(f"{i:050d}", "classic") for i in range(5000)]
    categories_df = read_table(
        spark, write_tables(tmp_path, pizza_categories=menu), "pizza_categories"
    )
    generate_sales_lines(spark, 100_000).write.parquet(str(tmp_path / "sales"))
    sales_df = spark.read.parquet(str(tmp_path / "sales"))
    expected = [("2015-01", 0, 1, 1, 100_000, 1e6)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        metrics = collect_execution_metrics(
            spark,
            lambda: assert_same_rows(launch_cohorts(sales_df, categories_df), expected),
        )
    assert sum(metrics.rows_sent) < 2 * len(menu)
