"""Shared utilities for document operators.

A *document* is a row with a ``doc_id`` and a ``text``. Null text is treated as empty, and a *word* is a run of
characters other than ASCII whitespace. Operators preserve all input rows and columns and add their own output
columns, which overwrite input columns of the same name. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import quoted, unique_column_name
from ovenbook.operators.spreading import repartition_small_scan
from ovenbook.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEYS = ("doc_key", "text_key")
_NULL_ID_SENTINEL = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, "documents")))


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )


def document_keys() -> list[Column]:
    """Return two non-null key columns that identify and order documents, even with null or duplicate IDs.

    Null IDs sort last, and ties are broken by a hash of the text. Rows with the same ID and text are treated as
    the same document.
    """
    return [column.alias(name) for name, column in zip(KEYS, _key_values())]


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``results`` onto ``docs`` as a struct column, which is null for unmatched documents.

    ``results`` must be unique on ``KEYS``. It is the build side of a shuffle hash join, so the document text is
    shuffled once and never sorted.
    """
    join_keys = [unique_column_name(docs, key) for key in KEYS]
    nested_df = results.select(*KEYS, F.struct(*results.drop(*KEYS).columns)).toDF(
        *join_keys, output_col
    )
    join_conditions = [
        value == F.col(key) for key, value in zip(join_keys, _key_values())
    ]
    return (
        docs.drop(output_col)
        .join(nested_df.hint("shuffle_hash"), join_conditions, "left")
        .drop(*join_keys)
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def apply_preserving_columns(
    docs: DataFrame, cols: Sequence[str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` to ``cols``, passing the other columns through and dropping any columns it adds."""
    name = unique_column_name(docs, "row")
    result = func(
        docs.select(
            *cols,
            F.struct(*(quoted(column) for column in docs.drop(*cols).columns)).alias(
                name
            )
        )
    )
    return result.select(
        *(
            column if column in cols else F.col(name)[column].alias(column)
            for column in docs.columns
        )
    )


def _key_values() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)),
        F.xxhash64(to_utf8_bytes("text")),
    ]
