import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenbook.llm.mixing import (
    mix_documents,
    repeated,
    run_source_mix,
    source_sizes,
    weighted_targets,
)
from ovenbook.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, split_words, write_corpus

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, lang string, size bigint"
CELLS = [
    (0, "a", "en", 700),
    (1, "a", "de", 100),
    (2, "b", "en", 150),
    (3, "b", "de", 50),
]


def collect_sampling_rates(spark, targets) -> np.ndarray:
    mixed = mix_documents(
        create_literal_df(spark, CELLS, SIZED_DOCS_SCHEMA), F.col("size"), targets
    )
    return np.array([row.rate for row in mixed.orderBy("doc_id").collect()])


def test_redistributes_excess_from_capped_sources():
    assert weighted_targets({"a": 400, "b": 200, "c": 200}) == {
        "a": 500,
        "b": 200,
        "c": 100,
    }
    assert weighted_targets({"a": 10, "b": 100, "c": 890, None: 0}) == {
        "a": 30,
        "b": 300,
        "c": 670,
        None: 0,
    }
    assert weighted_targets({}) == {}


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, tmp_path):
    rng = random.Random(1)
    sources = rng.choices(["B", "a", "b", "é", None], [1, 30, 30, 100, 30], k=600)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, rng.randrange(1, 80)) for seed in range(591)),
    ]
    rows = [
        *zip(range(600), texts, [None] * 600, sources),
        (600, None, None, "wordless"),
    ]
    result = run_source_mix(spark, write_corpus(tmp_path, rows)).collect()

    assert {row.doc_id: row["size"] for row in result} == {
        row[0]: len(split_words(row[1])) for row in rows
    }
    sorted_sources = "B", "a", "b", "wordless", "é", None
    sizes = {
        name: sum(row["size"] for row in result if row.source == name)
        for name in sorted_sources
    }
    for source, target in weighted_targets(sizes).items():
        source_rows = [row for row in result if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], target)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 40
        assert all(
            row.taken == row.copies * row["size"] and abs(row.copies - row.rate) < 1
            for row in source_rows
        )
    assert {row.copies for row in result if row.source == "B"} == {3}


def test_two_marginal_targets_produce_exponentially_tilted_rates(spark):
    rates = collect_sampling_rates(
        spark, {"source": {"a": 600, "b": 400}, "lang": {"en": 800, "de": 200}}
    )
    sampled_sizes = (rates * [size for *_, size in CELLS]).reshape(2, 2)
    assert [*sampled_sizes.sum(axis=1), *sampled_sizes.sum(axis=0)] == pytest.approx(
        [600, 400, 800, 200]
    )
    assert rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])


def test_redistributes_excess_from_capped_cells(spark):
    rates = collect_sampling_rates(
        spark, {"source": {"a": 600, "b": 400}, "lang": {"en": 600, "de": 400}}
    )
    assert rates == pytest.approx([0.5, 2.5, 250 / 150, 3.0], rel=1e-5)


def test_missing_target_keeps_rows_and_zero_target_drops_rows(spark):
    assert collect_sampling_rates(spark, {"source": {"b": 0}}) == pytest.approx(
        [1, 1, 0, 0], abs=1e-6
    )


def test_rejects_infeasible_targets_and_too_many_sources(spark):
    with pytest.raises(ValueError, match="cannot be met"):
        collect_sampling_rates(spark, {"source": {"a": 300, "b": 700}})
    with pytest.raises(ValueError, match="more than 1 sources"):
        source_sizes(
            create_literal_df(spark, CELLS, SIZED_DOCS_SCHEMA),
            F.col("size"),
            max_sources=1,
        )


def test_copies_do_not_depend_on_partitioning_or_other_columns(spark, as_if_large):
    rows = [(doc_id, "hot", None, 10) for doc_id in (*range(3000), 5, None)] + [
        (3001, "hot", None, None)
    ]
    docs = create_literal_df(spark, rows, SIZED_DOCS_SCHEMA)
    targets = {"source": {"hot": 45_000}}
    conflicting_docs = docs.repartition(5).withColumns(
        dict.fromkeys(["copies", "cell", "_cell", "draw"], F.lit("own"))
    )
    baseline, variant = (
        mix_documents(df, F.col("size"), targets).select("doc_id", "size", "copies")
        for df in (docs, conflicting_docs)
    )
    assert_same_rows(baseline, variant)
    assert repeated(baseline).agg(F.sum("size")).first()[0] == pytest.approx(
        45_000, abs=10
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_source_mix(spark, write_corpus(tmp_path, [])).count() == 0
