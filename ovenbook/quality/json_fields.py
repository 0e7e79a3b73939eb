"""An inventory of the fields and types in the received JSON files, used to detect schema drift."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import with_pushdown_barrier
from ovenbook.functions.json_text import MAX_DEPTH, element_count, is_too_deep
from ovenbook.operators.spreading import repartition_small_scan
from ovenbook.sources.availability import warn_per_file
from ovenbook.sources.tables import read_table

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
_COUNTS_SCHEMA = (
    "field_path string, json_type string, value_count bigint, file_count bigint"
)


def build_field_inventory(files: DataFrame) -> DataFrame:
    """Count values and well-formed files per JSON path (such as ``$[].ingredients[]``) and type.

    No built-in function handles arbitrary nesting, so each batch of files is traversed in Python. Files nested
    too deeply for Spark to validate are skipped with a warning.
    """

    def iter_field_types(text: str) -> Iterator[tuple[str, str]]:
        stack = [("$[]", element) for element in json.loads(text, parse_int=float)]
        while stack:
            path, value = stack.pop()
            yield path, _JSON_TYPES.get(type(value), "null")
            if isinstance(value, dict):
                stack.extend(
                    (f"{path}.{name}", member) for name, member in value.items()
                )
            elif isinstance(value, list):
                stack.extend((f"{path}[]", element) for element in value)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_counts, file_counts = Counter(), Counter()
            for text in batch.column(0):
                field_counts = Counter(iter_field_types(text.as_py()))
                value_counts.update(field_counts)
                file_counts.update(field_counts.keys())
            if value_counts:
                yield pa.record_batch(
                    {
                        # A JSON escape can produce an unpaired surrogate, which UTF-8 cannot encode.
                        "field_path": [
                            path.encode(errors="replace").decode()
                            for path, _ in value_counts
                        ],
                        "json_type": [json_type for _, json_type in value_counts],
                        "value_count": list(value_counts.values()),
                        "file_count": [file_counts[key] for key in value_counts],
                    }
                )

    skipped_files = files.filter(is_too_deep(F.col("json_text"))).select("file_name")
    warn_per_file(
        skipped_files, f"%s is nested deeper than {MAX_DEPTH} levels and is left out"
    )
    files_with_counts = repartition_small_scan(files).withColumn(
        "elements", with_pushdown_barrier(element_count(F.col("json_text")))
    )
    json_arrays = files_with_counts.dropna(subset="elements").select("json_text")
    return (
        json_arrays.mapInArrow(count_values, _COUNTS_SCHEMA)
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("file_count").alias("file_count"),
        )
    )


def run_json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nested fields and types that occur in the received JSON files."""
    return build_field_inventory(read_table(spark, data_dir, "ingredient_files"))
