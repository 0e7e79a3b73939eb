"""Filter low-quality documents with interpretable rules: two fixed base rules, then a learned decision list."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import alias_columns
from ovenbook.llm.corpus import read_documents, expand_struct
from ovenbook.llm.decision_lists import DecisionList, learn_decision_list
from ovenbook.llm.text_statistics import features, text_counts
from ovenbook.sources.tables import table_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn a decision list that identifies documents whose ``quality`` in ``labels`` is 0.

    Rules are fitted to the statistics of at most ``max_examples`` labelled documents, sampled by id hash.
    Labels with a null id or quality are ignored, and the lowest label per id is used. Documents that fail the base
    rules are excluded from training. If there are no valid labels, the list is empty and rejects nothing.
    """
    valid_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("poor"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    counts = text_counts("text")
    feature_cols = features(counts)
    examples = labelled.select(
        F.xxhash64("doc_id", "text").alias("draw"),
        "poor",
        _fails_base_rules(counts),
        *alias_columns(feature_cols),
    )
    table = examples.orderBy("draw").limit(max_examples).toArrow()
    passes_base_rules = ~np.asarray(table["base_failed"], bool)
    feature_values = {
        name: np.asarray(table[name], float)[passes_base_rules] for name in feature_cols
    }
    return learn_decision_list(
        feature_values, np.asarray(table["poor"], bool)[passes_base_rules]
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``TextCounts`` fields, ``base_failed``, ``kept`` and the first matching learned ``rule``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts), or if more
    than ``MAX_REPEATED_PERCENT`` percent of its words are in repeated trigrams. It is kept if it passes the base
    rules and no learned rule matches. Each row is evaluated independently on its full text, without a shuffle.
    """
    return expand_struct(docs, _quality_result(rules))


def filter_quality_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, preserving the input columns."""
    return docs.filter(_quality_result(rules)["kept"])


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels, then return each document's statistics and whether to keep it for training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return evaluate_quality(
        docs, learn_quality_rules(docs, read_labels(spark, data_dir))
    ).drop("text")


def _quality_result(rules: DecisionList) -> Column:
    counts = text_counts("text")
    base_failed = _fails_base_rules(counts)
    rule = rules.first_match(features(counts))
    return (
        counts.withField("base_failed", base_failed)
        .withField("kept", ~base_failed & rule.isNull())
        .withField("rule", rule)
    )


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return ((counts["n_words"] < MIN_WORDS) | is_repetitive).alias("base_failed")
