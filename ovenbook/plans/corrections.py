"""Apply corrections to the nightly batch's staged sales and refresh its published outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.periods import DEFAULT_PERIOD, Period
from ovenbook.plans.analytics import DEFAULT_QUESTIONS, Questions
from ovenbook.plans.layout import Layout
from ovenbook.plans.months import MonthlySales
from ovenbook.plans.nightly import attempt_stages, morning_report, publishing_stages
from ovenbook.plans.order_book import OrderBook
from ovenbook.plans.run_log import RunLog
from ovenbook.sources.availability import CachedSource, Source, open_sources
from ovenbook.sources.csv_files import LandedCsvSource
from ovenbook.sources.parquet import ParquetSource
from ovenbook.sources.scratch import scratch_path
from ovenbook.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Correction:
    """A backfill of ``period`` from a new ``export``, followed by a merge of ``uploads``, on a nightly output root."""

    export: Source
    uploads: Source
    categories: Source
    ingredients: Source
    layout: Layout
    period: Period
    questions: Questions = DEFAULT_QUESTIONS
    price_basis: str = "unit"

    def run(self, spark: SparkSession) -> None:
        """Run the pipeline with the correction as its ingest stage, recording the attempt in the root's run log.

        Unaffected months are not rewritten. A failed run is safe to retry.
        """
        menu_sources = CachedSource(self.categories), CachedSource(self.ingredients)
        staged = MonthlySales.below(spark, self.layout.root)
        export, uploads, *_ = open_sources(
            spark, self.export, self.uploads, *menu_sources
        )

        def apply_corrections() -> dict[str, int]:
            staged.replace_period(export, self.period)
            OrderBook(spark, self.layout.root).merge(uploads)
            return {"staged_sales": staged.read().count()}

        downstream_stages = publishing_stages(
            spark, self.layout, menu_sources, self.questions, None, self.price_basis
        )
        attempt_stages(
            RunLog(spark, self.layout),
            {"ingest": apply_corrections, **downstream_stages},
            repr(self),
        )


def build_correction_report(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return the ``morning_report`` plus the staged line count for each month."""
    monthly_counts = (
        MonthlySales.below(spark, layout.root).read().groupBy("order_month").count()
    )
    return morning_report(spark, layout).union(
        monthly_counts.select(F.lit("staged_month"), "*")
    )


def run_nightly_corrections_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Backfill ``period`` in the staged sales, merge the uploads, and republish revenue and analytics."""
    layout = Layout(output or scratch_path(spark, "corrections"))
    MonthlySales.below(spark, layout.root).start_from(
        read_table(spark, data_dir, "pizza_sales")
    )
    export = LandedCsvSource(table_path(data_dir, "sales_csv_lines"))
    tables = ("sales_uploads", "pizza_categories", "pizza_ingredients")
    Correction(
        export,
        *(ParquetSource(table_path(data_dir, table)) for table in tables),
        layout,
        period
    ).run(spark)
    return build_correction_report(spark, layout)
