"""Entry points for jobs that operate on raw files and relational tables instead of a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ovenbook.periods import Period
from ovenbook.plans.analytics import (
    DEFAULT_QUESTIONS,
    Questions,
    answer_questions,
    answer_sheet,
)
from ovenbook.plans.corrections import Correction, build_correction_report
from ovenbook.plans.ingest import RawSources, ingest_sales
from ovenbook.plans.intake import FileIntake
from ovenbook.plans.layout import Layout
from ovenbook.plans.months import MonthlySales, StagedSalesSource
from ovenbook.plans.nightly import NightlyBatch, morning_report
from ovenbook.plans.relational import (
    extract_table,
    publish_nightly,
    read_summaries,
    seed_categories,
)
from ovenbook.plans.run_log import RunLog
from ovenbook.plans.staged import StagedSources
from ovenbook.plans.transform import transform_sales
from ovenbook.sources.availability import Source, open_sources
from ovenbook.sources.csv_files import CsvSource
from ovenbook.sources.database import Database, TableSource
from ovenbook.sources.json_files import JsonSource
from ovenbook.sources.parquet import ParquetSource, overwrite_dataset
from ovenbook.sources.tables import table_path


@dataclass(frozen=True)
class MenuSources:
    """Menu source locations: JSON ingredient lists, plus categories from a relational table or Parquet."""

    ingredients_json: str
    categories_table: str = "pizza_categories"
    categories_parquet: str | None = None
    jdbc_url: str | None = None

    def sources(self) -> tuple[Source, Source]:
        if self.categories_parquet:
            return ParquetSource(self.categories_parquet), JsonSource(
                self.ingredients_json
            )
        database = Database.from_environment(self.jdbc_url)
        return TableSource(database, self.categories_table), JsonSource(
            self.ingredients_json
        )

    def with_staged_sales(self, layout: Layout) -> StagedSources:
        return StagedSources(
            StagedSalesSource(layout.path("staged_sales")), *self.sources()
        )


def run_ingest(
    spark: SparkSession,
    sales_csv: str,
    menu: MenuSources,
    output: str,
    allow_stale: bool = False,
) -> DataFrame:
    """Validate all sources and stage the CSV export under the output root."""
    sources = RawSources(CsvSource(sales_csv), *menu.sources())
    return ingest_sales(
        spark, sources, Layout(output).path("staged_sales"), allow_stale
    ).rows


def run_transform(
    spark: SparkSession,
    menu: MenuSources,
    output: str,
    partitions: int | None = None,
    price_basis: str = "unit",
) -> DataFrame:
    """Enrich the sales staged under the output root and publish their revenue there."""
    layout = Layout(output)
    datasets = transform_sales(
        spark, menu.with_staged_sales(layout), layout, partitions, price_basis
    )
    return datasets["category_revenue"].rows


def run_analytics(
    spark: SparkSession,
    menu: MenuSources,
    output: str,
    questions: Questions = DEFAULT_QUESTIONS,
) -> DataFrame:
    """Answer the three business questions from the sales staged under the output root."""
    layout = Layout(output)
    return answer_sheet(
        answer_questions(spark, menu.with_staged_sales(layout), layout, questions)
    )


def run_nightly(
    spark: SparkSession,
    sales_csv: str,
    menu: MenuSources,
    output: str,
    questions: Questions = DEFAULT_QUESTIONS,
    restart: bool = False,
    allow_stale: bool = False,
    partitions: int | None = None,
    price_basis: str = "unit",
) -> DataFrame:
    """Run ingest, transform and analytics, stopping at the first stage that fails."""
    sources = RawSources(CsvSource(sales_csv), *menu.sources())
    layout = Layout(output)
    NightlyBatch(sources, layout, questions, allow_stale, partitions, price_basis).run(
        spark, restart
    )
    return morning_report(spark, layout)


def run_nightly_log(spark: SparkSession, output: str) -> DataFrame:
    """Show the status, row count and timing of each nightly batch stage, latest attempt first."""
    return RunLog(spark, Layout(output)).records().orderBy("attempt", ascending=False)


def run_restage(
    spark: SparkSession, sales_csv: str, output: str, period: Period
) -> DataFrame:
    """Overwrite one period of the sales staged under the output root from a new CSV export."""
    (export_df,) = open_sources(spark, CsvSource(sales_csv))
    staged_sales = MonthlySales.below(spark, output)
    staged_sales.replace_period(export_df, period)
    return staged_sales.read_period(period)


def run_correct(
    spark: SparkSession,
    sales_csv: str,
    uploads: str,
    menu: MenuSources,
    output: str,
    rerun: Period,
    questions: Questions = DEFAULT_QUESTIONS,
    price_basis: str = "unit",
) -> DataFrame:
    """Restage a period and merge uploads under the output root, then republish revenue and analytics results."""
    sources = (CsvSource(sales_csv), ParquetSource(uploads), *menu.sources())
    layout = Layout(output)
    Correction(*sources, layout, rerun, questions, price_basis).run(spark)
    return build_correction_report(spark, layout)


def run_publish(
    spark: SparkSession, output: str, jdbc_url: str | None = None
) -> DataFrame:
    """Overwrite the relational summary tables with the results of the completed run under the output root."""
    database = Database.from_environment(jdbc_url)
    publish_nightly(spark, Layout(output), database)
    return read_summaries(spark, database)


def run_intake(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Stage new CSV files from the landing directory and show the full ingestion ledger."""
    intake = FileIntake(spark, output)
    intake.take_folder(CsvSource(landing))
    return intake.ledger()


def run_read_json(
    spark: SparkSession, ingredients_json: str, all_fields: bool = False
) -> DataFrame:
    """Read JSON ingredient lists, optionally with all fields, including nested ones."""
    return JsonSource(ingredients_json, all_fields).read(spark)


def run_seed_categories(
    spark: SparkSession,
    offered: str,
    quarantine: str,
    table: str = "pizza_categories",
    jdbc_url: str | None = None,
) -> DataFrame:
    """Insert new pizzas from a Parquet dataset into the relational category table."""
    database = Database.from_environment(jdbc_url)
    seed_categories(
        *open_sources(spark, ParquetSource(offered)), database, table, quarantine
    )
    return TableSource(database, table).read(spark)


def run_extract_table(
    spark: SparkSession,
    table: str,
    output: str,
    column: str = "order_id",
    ranges: int = 8,
    lower: int | None = None,
    upper: int | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Copy a relational table to Parquet using parallel reads, range-partitioned on a numeric column."""
    return extract_table(
        spark,
        Database.from_environment(jdbc_url),
        table,
        output,
        column,
        ranges,
        lower,
        upper,
    ).rows


def run_land_csv(spark: SparkSession, sales_csv: str, data_dir: str) -> DataFrame:
    """Load CSV files into a data directory as the ``sales_csv_lines`` table."""
    return overwrite_dataset(
        CsvSource(sales_csv).numbered_lines(spark),
        table_path(data_dir, "sales_csv_lines"),
    ).rows


def run_land_json(
    spark: SparkSession, ingredients_json: str, data_dir: str
) -> DataFrame:
    """Load JSON files into a data directory as the ``ingredient_files`` table."""
    documents_df = JsonSource(ingredients_json).documents(spark)
    return overwrite_dataset(
        documents_df, table_path(data_dir, "ingredient_files")
    ).rows
