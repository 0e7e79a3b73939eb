from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ovenbook.llm.corpus import read_documents
from ovenbook.llm.tokenization import resolve_tokenizer_path
from ovenbook.sources.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(seed, 120) for seed in range(60)]
    low_quality_texts = [
        generate_text(seed, 120).replace(" ", "$$$ ") for seed in range(60, 90)
    ]
    partial_duplicate = (
        f"{generate_text(90, 60)}\n{clean_texts[2][:400]}\n{generate_text(91, 60)}"
    )
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        apply_random_edits(clean_texts[1], 1, 1),
        partial_duplicate,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        tmp_path, [*rows, rows[5]], [(doc_id, int(doc_id < 60)) for doc_id in range(90)]
    )
    conflicting_columns = dict.fromkeys(
        ["kept", "spans", "rate", "copies", "copy", "_row", "a.b"], F.lit("own")
    )
    docs = read_documents(spark, data_dir).withColumns(conflicting_columns)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert name == "bpe_tokens" or docs.dtypes == input_docs.dtypes
        results.append(docs.collect())
    filtered, deduplicated, span_deduplicated, mixed, encoded = results

    assert sorted(row.doc_id for row in filtered) == sorted([*range(60), 5, 90, 91, 92])
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 92]
    expected_texts = dict(enumerate(clean_texts)) | {
        92: f"{generate_text(90, 60)}\n\n{generate_text(91, 60)}"
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in span_deduplicated} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert Counter(row.source for row in mixed) == {"a": 38, "b": 15, None: 8}
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.token_ids == reference_tokenizer.encode(expected_texts[row.doc_id]).ids
        for row in encoded
    )
    assert all(row[name] == "own" for row in encoded for name in conflicting_columns)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
