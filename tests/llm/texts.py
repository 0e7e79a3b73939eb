"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ovenbook.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "two  Words",
    "no break here\x1cor\x85there",
    "ÉCOLE école ΣΟΦΟΣ İstanbul é 中文 😀😀\x00",
    "12 + 34 = 46",
]
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghilmnorstué") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, size: int) -> set[str]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        " ".join(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    } - {""}


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return create_literal_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def write_corpus(
    data_dir: Path, rows: Sequence[tuple], labels: Sequence[tuple] = ()
) -> str:
    """Write (doc_id, text, lang, source) rows and (doc_id, quality) labels to Parquet and return the directory."""
    records = [
        dict(zip(_DOCUMENT_SCHEMA.names, (*row, len(row[1] or "")))) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, _DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, label)) for label in labels], schema
    )
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
