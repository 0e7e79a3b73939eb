"""Stage the CSV export with schema validation or header-based column mapping instead of plain positional parsing."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.concurrency import run_concurrently
from ovenbook.functions.csv_cells import (
    has_cells,
    header_names,
    is_point_number,
    typed_cell,
)
from ovenbook.functions.dates import is_valid_time, real_day
from ovenbook.functions.text import tidy
from ovenbook.operators.joins import Lookup
from ovenbook.operators.spreading import repartition_small_scan
from ovenbook.schemas import SALES_COLUMNS
from ovenbook.sources.availability import warn_per_file
from ovenbook.sources.csv_files import (
    LINE_KEY,
    bind_cells,
    file_outlines,
    typed_columns,
)
from ovenbook.sources.parquet import WriteResult, overwrite_dataset
from ovenbook.sources.scratch import materialize, scratch_path
from ovenbook.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The validation status of every data line, and the write results for the accepted and rejected datasets."""

    verdicts: DataFrame
    accepted: WriteResult
    rejected: WriteResult


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into sales columns and add a ``verdict``: the first failed check, or ``accepted``.

    Empty fields pass all value checks.
    """
    fields = {name: F.col(name) for name in SALES_COLUMNS}
    checks = {
        "order_id": typed_cell(fields["order_id"], "bigint").isNotNull(),
        "order_date": real_day(fields["order_date"]).isNotNull(),
        "order_time": is_valid_time(fields["order_time"]),
        "quantity": typed_cell(fields["quantity"], "int").isNotNull(),
        "price": is_point_number(fields["price"]),
    }
    verdict = F.when(~has_cells(F.col("line_text"), len(SALES_COLUMNS)), "cell_count")
    for name, is_valid in checks.items():
        verdict = verdict.when((fields[name] != "") & ~is_valid, name)
    return bind_cells(lines).select(
        *LINE_KEY,
        "line_text",
        verdict.otherwise("accepted").alias("verdict"),
        *typed_columns(),
    )


def validate_and_write_lines(lines: DataFrame, output: str) -> ValidationResult:
    """Write lines that match the schema to ``accepted`` and the rest to ``rejected`` under ``output``."""
    validated = materialize(validate_lines(repartition_small_scan(lines)))
    verdicts = validated.select(*LINE_KEY, "line_text", "verdict")
    is_accepted = F.col("verdict") == "accepted"
    accepted, rejected = run_concurrently(
        lines.sparkSession,
        lambda: overwrite_dataset(
            validated.filter(is_accepted).select(*LINE_KEY, *SALES_COLUMNS),
            f"{output}/accepted",
        ),
        lambda: overwrite_dataset(verdicts.filter(~is_accepted), f"{output}/rejected"),
    )
    log.info(
        "accepted %d lines and rejected %d", accepted.row_count, rejected.row_count
    )
    return ValidationResult(verdicts, accepted, rejected)


def parse_sales_by_header(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines into order lines, mapping columns by the names in each file's header.

    Matching ignores case and surrounding whitespace. Missing columns are set to null and logged as a warning.
    """
    column_names = F.transform(header_names(F.col("header")), tidy)
    positions = F.transform(
        F.lit(list(SALES_COLUMNS)),
        lambda name: F.zeroifnull(F.array_position("names", name)),
    )
    files = (
        file_outlines(lines)
        .withColumn("names", column_names)
        .select("file_name", positions.alias("places"))
    )
    headers = Lookup(files, "file_name")

    missing_cols = F.filter(
        F.lit(list(SALES_COLUMNS)), lambda _, index: F.get("places", index) == 0
    )
    incomplete_files = headers.rows.filter(F.array_contains("places", 0))
    warn_per_file(
        incomplete_files.select("file_name", F.array_join(missing_cols, ", ")),
        "%s lacks the columns %s",
    )

    indexes = [
        F.get("places", index).cast("int") - 1 for index in range(len(SALES_COLUMNS))
    ]
    return bind_cells(headers.join(repartition_small_scan(lines)), indexes).select(
        *LINE_KEY, *typed_columns()
    )


def run_csv_reject_bad_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the CSV lines into accepted and rejected datasets and return each line's validation status."""
    lines = read_table(spark, data_dir, "sales_csv_lines")
    return validate_and_write_lines(
        lines, output or scratch_path(spark, "screened")
    ).verdicts


def run_csv_ingest_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage CSV files with schema drift (reordered, missing or extra columns) as one dataset."""
    staged = parse_sales_by_header(read_table(spark, data_dir, "sales_csv_lines"))
    return overwrite_dataset(staged, output or scratch_path(spark, "staged_sales")).rows
