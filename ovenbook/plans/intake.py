"""Incremental ingestion of newly landed CSV files, tracked in a ledger so that no file is loaded twice."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.concurrency import run_concurrently
from ovenbook.functions.fingerprints import rows_fingerprint
from ovenbook.operators.joins import Lookup
from ovenbook.operators.sequences import with_skew_safe_window
from ovenbook.operators.spreading import repartition_small_scan
from ovenbook.plans.csv_staging import validate_lines
from ovenbook.quality.headers import header_findings
from ovenbook.schemas import SALES_SCHEMA, SALES_COLUMNS, TABLE_SCHEMAS
from ovenbook.sources.availability import warn_per_file
from ovenbook.sources.csv_files import LINE_KEY, CsvSource, file_outlines
from ovenbook.sources.partitioned import PartitionedDataset
from ovenbook.sources.scratch import Workspace, checkpoint, scratch_path
from ovenbook.sources.tables import read_table

_LEDGER_SCHEMA = (
    "file_name string, status string, copy_of string, data_lines bigint, staged_lines bigint, "
    "rejected_lines bigint, content string"
)


class FileIntake:
    """Maintains the file ledger, the staged lines, and the rejected lines and files, each partitioned by run.

    A run is committed by its ledger partition, which is written last. An interrupted run is retried under the
    same run number and overwrites its partial output.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        def make_dataset(name: str, schema: str) -> PartitionedDataset:
            return PartitionedDataset(
                spark, f"{root}/{name}", f"{schema}, run_no int", "run_no"
            )

        self._spark = spark
        self._ledger = make_dataset("ledger", _LEDGER_SCHEMA)
        self._staged = make_dataset(
            "accepted", f"file_name string, line_no bigint, {SALES_SCHEMA}"
        )
        self._rejected = make_dataset(
            "rejected", f"{TABLE_SCHEMAS['sales_csv_lines']}, verdict string"
        )
        self._bad_headers = make_dataset("bad_header", TABLE_SCHEMAS["sales_csv_lines"])

    def take_folder(self, source: CsvSource) -> None:
        """Ingest new files from a landing directory via ``take``. Files already in the ledger are never opened."""
        self._ledger.recover()
        # Spark plans a scan from a file list on the driver, so the new paths have to be collected anyway.
        new_paths = [
            file.path
            for file in source.files(self._spark)
            .join(self.ledger(), "file_name", "anti")
            .collect()
        ]
        if new_paths:
            self.take(source.numbered_lines(self._spark, new_paths))

    def take(self, lines: DataFrame) -> None:
        """Ingest numbered lines from files not yet in the ledger, staging accepted lines and recording the files."""
        self._ledger.recover()
        run_no = self._next_run()
        new_files = Lookup(
            lines.select("file_name")
            .distinct()
            .join(self.ledger(), "file_name", "anti"),
            "file_name",
        )
        if new_files.is_empty:
            return
        lines = new_files.join(repartition_small_scan(lines), "semi")
        files = self._judged(lines)
        warn_per_file(
            files.filter("status != 'loaded'").select("file_name", "status"),
            "%s is not loaded: %s",
        )
        entries = files.join(
            self._store_lines(lines, files, run_no), "file_name", "left"
        ).fillna(0)
        self._ledger.rewrite(
            entries.withColumn("run_no", F.lit(run_no)), [run_no], f"run-{run_no}"
        )

    def ledger(self) -> DataFrame:
        metric_cols = ("data_lines", "staged_lines", "rejected_lines")
        return self._ledger.read().select(
            "file_name", "run_no", "status", "copy_of", *metric_cols
        )

    def staged(self) -> DataFrame:
        """Return the accepted lines from all committed runs."""
        return self._staged.read().filter(F.col("run_no") < self._next_run())

    def _next_run(self) -> int:
        return next(
            run_no
            for run_no in count(1)
            if not self._ledger.has_applied(f"run-{run_no}")
        )

    def _judged(self, lines: DataFrame) -> DataFrame:
        """Assign each new file a ``status``. Among duplicate files, the original is the first by run, then by name."""
        numbered = with_skew_safe_window(
            lines, ["file_name"], ["line_no"], totals={"place": F.lit(1)}
        )
        fingerprints = numbered.groupBy("file_name").agg(
            F.to_json(rows_fingerprint("place", "line_text")).alias("content")
        )
        files = checkpoint(file_outlines(lines).join(fingerprints, "file_name"))
        known_files = self._ledger.read().select("content", "run_no", "file_name")
        all_files = known_files.union(
            files.select("content", F.lit(self._next_run()), "file_name")
        )
        originals = all_files.groupBy("content").agg(
            F.min(F.struct("run_no", "file_name")).file_name.alias("original")
        )
        status = (
            F.when(F.col("data_lines") == 0, "empty")
            .when(F.col("original") != F.col("file_name"), "resent")
            .when(
                F.exists(
                    header_findings(F.col("header")),
                    lambda finding: finding.status != "ok",
                ),
                "bad_header",
            )
            .otherwise("loaded")
        )
        classified = files.join(originals, "content").withColumn("status", status)
        return checkpoint(
            classified.withColumn(
                "copy_of", F.when(F.col("status") == "resent", F.col("original"))
            )
        )

    def _store_lines(
        self, lines: DataFrame, files: DataFrame, run_no: int
    ) -> DataFrame:
        """Write the accepted, rejected and bad-header lines, and return line counts for each loaded file."""
        lines = Lookup(files.select("file_name", "status"), "file_name").join(lines)
        is_accepted = F.col("verdict") == "accepted"
        with Workspace(self._spark) as workspace:
            validated = workspace.table(
                validate_lines(lines.filter("status = 'loaded'"))
            )
            counts = F.count_if(is_accepted).alias("staged_lines"), F.count_if(
                ~is_accepted
            ).alias("rejected_lines")
            *_, counts_by_file = run_concurrently(
                self._spark,
                lambda: self._staged.replace_one(
                    validated.filter(is_accepted).select(*LINE_KEY, *SALES_COLUMNS),
                    run_no,
                ),
                lambda: self._rejected.replace_one(
                    validated.filter(~is_accepted).drop(*SALES_COLUMNS), run_no
                ),
                lambda: self._bad_headers.replace_one(
                    lines.filter("status = 'bad_header'").drop("status"), run_no
                ),
                lambda: checkpoint(validated.groupBy("file_name").agg(*counts)),
            )
        return counts_by_file


def run_csv_file_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff_file_name: str = "sales_20150101",
) -> DataFrame:
    """Ingest the landed CSV files in two runs, first those that sort before ``cutoff_file_name``, and return the ledger."""
    lines = read_table(spark, data_dir, "sales_csv_lines")
    intake = FileIntake(spark, output or scratch_path(spark, "intake"))
    intake.take(lines.filter(F.col("file_name") < cutoff_file_name))
    intake.take(lines)
    return intake.ledger()
