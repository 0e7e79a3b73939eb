"""Corpus pipeline: quality filtering, near-deduplication, repeated span removal, source mixing and tokenization.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns.
Every stage accepts empty input; each operator documents how it handles nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.llm.corpus import apply_preserving_columns, read_documents, word_count
from ovenbook.llm.mixing import mix_documents, repeated, source_sizes, weighted_targets
from ovenbook.llm.near_duplicates import drop_near_duplicates
from ovenbook.llm.quality_rules import (
    filter_quality_documents,
    learn_quality_rules,
    read_labels,
)
from ovenbook.llm.repeated_spans import remove_repeated_spans
from ovenbook.llm.tokenization import BpeCodec, resolve_tokenizer_path
from ovenbook.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the fixed rules and those learned from the labels in ``sf_dir``, dropping null and short texts."""
    return filter_quality_documents(
        docs, learn_quality_rules(docs, read_labels(spark, sf_dir))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% similarity on five-word shingles), keeping the first per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 100-byte spans that occurred earlier, drop documents left empty and recompute ``n_chars``."""
    deduped_df = apply_preserving_columns(
        docs, ["doc_id", "text"], remove_repeated_spans
    )
    return deduped_df.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 5, 2, 1, with the null source last.

    Each document appears up to three times and keeps its id.
    """
    targets = {"source": weighted_targets(source_sizes(docs, word_count("text")))}
    return apply_preserving_columns(
        docs,
        ["doc_id", "text", "source"],
        lambda df: repeated(mix_documents(df, word_count("text"), targets)),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    encoded_df = BpeCodec(resolve_tokenizer_path("word_bpe_49k.json")).add_tokens(docs)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
