import numpy as np
from pyspark.sql import functions as F

from ovenbook.llm.decision_lists import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from ovenbook.llm.quality_rules import (
    filter_quality_documents,
    evaluate_quality,
    learn_quality_rules,
    read_labels,
    run_quality_rules,
)
from ovenbook.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    split_words,
    write_corpus,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(" ".join(words[start : start + 3]), []).append(start)
    repeated = {
        start + offset
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:index]
            for index, line in enumerate(lines)
        ),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_counts_match_reference_implementation(spark, small_dir):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    edge_cases = [
        "a a a a",
        "x\n \nx\n \nx \nx",
        "<#é|>",
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        generate_text(3, 90_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edge_cases,
        *(row["text"] for row in read_table_rows(small_dir)),
    ]
    evaluated_df = evaluate_quality(documents(spark, texts), DecisionList())
    expected = [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(evaluated_df.select("doc_id", *COUNT_COLUMNS), expected)
    assert evaluated_df.filter("kept = base_failed").isEmpty()


def test_recovers_known_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.9) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    model = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.05))
    predicted = np.any([rule.holds(features) for rule in model.rules], axis=0)
    assert (predicted == true_labels).mean() > 0.99
    assert sum(len(rule.thresholds) for rule in model.rules) <= 6


def test_learns_no_rules_from_random_or_constant_features():
    rng = np.random.default_rng(2)
    features = {"noise": rng.random(3000), "constant": np.ones(3000)}
    assert learn_decision_list(features, rng.random(3000) < 0.2) == DecisionList()


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            Rule((Threshold("x", True, 2),)),
            Rule((Threshold("x", True, 0), Threshold("x", False, 9))),
        )
    )
    matches_df = spark.range(4).select(rules.first_match({"x": F.col("id")}))
    assert [rule for (rule,) in matches_df.collect()] == [
        None,
        "x > 0 AND x <= 9",
        "x > 0 AND x <= 9",
        "x > 2",
    ]


def test_rules_generalize_to_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = read_labels(spark, data_dir)
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    holdout_df = evaluate_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), rules
    ).filter("NOT base_failed")
    accuracy, keep_all_accuracy = holdout_df.agg(
        F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.avg("quality")
    ).first()
    assert accuracy > 0.93 and accuracy > keep_all_accuracy + 0.04


def test_handles_invalid_labels_duplicate_rows_and_column_name_conflicts(spark):
    texts = [
        generate_text(seed, 60).replace(" ", "### " if seed % 3 == 0 else " ")
        for seed in range(120)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(120)] + [
        (None, 0),
        (1, None),
        (0, 1),
        (999, 0),
    ]
    docs = documents(
        spark, [*texts, texts[1], texts[1]], [*range(120), 1, None]
    ).withColumn("kept", F.lit("own"))
    filtered_df = filter_quality_documents(
        docs, learn_quality_rules(docs, create_literal_df(spark, labels, LABELS_SCHEMA))
    )
    expected = [doc_id for doc_id in range(120) if doc_id % 3] + [1, None]
    assert_same_rows(
        filtered_df.select("doc_id", "kept"), [(doc_id, "own") for doc_id in expected]
    )
    assert evaluate_quality(docs, DecisionList()).filter("kept").count() == 122


def test_empty_tables(spark, tmp_path):
    assert run_quality_rules(spark, write_corpus(tmp_path, [])).count() == 0
