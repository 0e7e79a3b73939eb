"""Partitioned Parquet datasets that support partition-level overwrites."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovenbook.sources.availability import SourceUnavailable
from ovenbook.sources.files import Folder, ManagedFolder
from ovenbook.sources.folder_writers import file_per_folder, has_too_many_folders
from ovenbook.sources.parquet import WriteResult, read_or_empty, overwrite_dataset
from ovenbook.sources.scratch import materialize

log = logging.getLogger(__name__)

Partitions = Sequence[str | int]

# Parquet readers skip names that start with an underscore.
_PENDING = "_pending"
_APPLIED = "_applied"
_MANIFEST = "manifest.json"
_RECOVERED = "recovered.json"
_LOADED = "_loaded"


class IncompatibleLayout(SourceUnavailable):
    """The existing data uses a layout that an update would make unreadable."""


@dataclass(frozen=True)
class PartitionedDataset:
    """A plain Parquet dataset partitioned by ``column``. Concurrent writes are not supported.

    Partition values are months, days or bucket numbers, so they are low-cardinality and path-safe.
    """

    spark: SparkSession
    path: str
    schema: str
    column: str

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole dataset or only the given partitions. The result is empty before the first write."""
        df = read_or_empty(self.spark, self.path, self.schema)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.column).isin(list(partitions)))
        )

    def has_applied(self, label: str) -> bool:
        """Return whether the ``rewrite`` with this label has been applied."""
        return Folder(self.spark, f"{self.path}/{_APPLIED}").holds(label)

    def notes(self, label: str) -> Any:
        """Return the metadata stored by the ``rewrite`` with this label, or None if it has not been applied."""
        applied_dir = Folder(self.spark, f"{self.path}/{_APPLIED}")
        return (
            applied_dir.read_json(label).get("notes")
            if applied_dir.holds(label)
            else None
        )

    def is_loaded(self) -> bool:
        """Return whether a load or rewrite has completed. Spark's own ``_SUCCESS`` marker may be disabled."""
        folder = Folder(self.spark, self.path)
        return folder.holds(_LOADED) or folder.holds("_SUCCESS")

    def is_flat(self) -> bool:
        """Return whether the root contains unpartitioned data files, which Spark ignores once partitions exist."""
        return Folder(self.spark, self.path).count("*.parquet") > 0

    def partitions(self) -> list[str]:
        """List the values of the existing partition directories."""
        prefix = f"{self.column}="
        names = Folder(self.spark, self.path).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the sorted distinct partition values in ``df``."""
        return sorted(row[0] for row in df.select(self.column).distinct().collect())

    def load_once(self, df: DataFrame, prescan: bool = False) -> None:
        """Run the initial load with ``replace_all``, unless the dataset is already loaded."""
        self._refuse_flat()
        if not self.is_loaded():
            self.replace_all(df, prescan)

    def replace_all(self, df: DataFrame, prescan: bool = False) -> int:
        """Overwrite the whole dataset and return the number of rows written.

        Existing data, even if unpartitioned, is deleted only after all new rows are written. There is no shuffle
        unless ``prescan`` is enabled and finds so many partitions that a task would fall back to sorting its input.
        """
        if self.is_flat():
            df = materialize(df)
            writer = (
                self._conform(df)
                .limit(0)
                .write.option("partitionOverwriteMode", "static")
            )
            writer.parquet(self.path, mode="overwrite", partitionBy=self.column)
        self.recover()
        needs_rebalance = prescan and has_too_many_folders(df, self.column)
        row_count = self._overwrite(
            self._balanced(df) if needs_rebalance else self._conform(df),
            self.partitions(),
        )
        self._mark_loaded()
        return row_count

    def replace_one(self, df: DataFrame, partition_value: str | int) -> WriteResult:
        """Overwrite a single partition with ``df``, which must not include the partition column."""
        return overwrite_dataset(df, f"{self.path}/{self.column}={partition_value}")

    def append(self, df: DataFrame) -> Partitions:
        """Append ``df`` and return the partitions written."""
        return self._write_folders(self._balanced(df), "append")["filled"]

    def replace(self, df: DataFrame, partitions: Partitions) -> None:
        """Overwrite ``partitions`` with ``df``. Use this for data that a rerun can recompute."""
        if partitions:
            self._overwrite(self._balanced(df), partitions)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Partitions,
        label: str | None = None,
        metadata: Any = None,
    ) -> None:
        """Overwrite ``partitions`` with data derived from those same partitions.

        Spark deletes the old partition before moving the new one in, so a crash in between would lose the
        only copy. The new data is therefore staged first for ``recover`` to replay. A change that must not be
        applied twice takes a ``label`` to check with ``has_applied``, and optional JSON-serializable ``metadata``.
        """
        self._refuse_flat()
        if not partitions and label is None:
            return
        staging_dir = ManagedFolder(self.spark, f"{self.path}/{_PENDING}", "rewrite")
        self._balanced(df).write.parquet(f"{staging_dir.path}/rows")
        staging_dir.add_json(
            _MANIFEST,
            {"partitions": list(partitions), "label": label, "notes": metadata},
        )
        self._apply(staging_dir)
        staging_dir.discard(first=_MANIFEST)

    def recover(self) -> Partitions:
        """Complete any interrupted ``rewrite`` and return its partitions. Call this before reading rows to rewrite."""
        recovered = []
        for name in Folder(self.spark, f"{self.path}/{_PENDING}").names():
            staging_dir = Folder(self.spark, f"{self.path}/{_PENDING}/{name}")
            if staging_dir.holds(_MANIFEST) and not staging_dir.holds(_RECOVERED):
                log.warning("finishing the interrupted update %s", staging_dir.path)
                recovered += self._apply(staging_dir)
                staging_dir.add_json(_RECOVERED, True)
        return recovered

    def _apply(self, staging_dir: Folder) -> Partitions:
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{staging_dir.path}/rows"
        )
        manifest = staging_dir.read_json(_MANIFEST)
        self._overwrite(staged_df, manifest["partitions"])
        self._mark_loaded()
        if manifest["label"] and not self.has_applied(manifest["label"]):
            Folder(self.spark, f"{self.path}/{_APPLIED}").add_json(
                manifest["label"], manifest
            )
        return manifest["partitions"]

    def _mark_loaded(self) -> None:
        folder = Folder(self.spark, self.path)
        if not folder.holds(_LOADED):
            folder.add_json(_LOADED, True)

    def _refuse_flat(self) -> None:
        if self.is_flat():
            raise IncompatibleLayout(
                f"{self.path} is not laid out by {self.column}; load it anew before updating it"
            )

    def _overwrite(self, df: DataFrame, partitions: Partitions) -> int:
        metrics = self._write_folders(df, "overwrite")
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
        for value in set(map(str, partitions)).intersection(self.partitions()) - set(
            map(str, metrics["filled"])
        ):
            self.replace_one(df.drop(self.column).limit(0), value)
        return metrics["count"]

    def _write_folders(self, df: DataFrame, mode: str) -> dict[str, Any]:
        """Write ``df`` and return metrics. Spark stages the files and commits them only after all tasks succeed."""
        self._refuse_flat()
        observation = Observation()
        written_partitions = F.sort_array(F.collect_set(self.column)).alias("filled")
        writer = df.observe(
            observation, written_partitions, F.count("*").alias("count")
        ).write
        with file_per_folder(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode, partitionBy=self.column
            )
        return observation.get

    def _conform(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return df.select(*(F.col(field.name).cast(field.dataType) for field in fields))

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Adaptive query execution splits large partitions."""
        return self._conform(df).hint("rebalance", self.column)
