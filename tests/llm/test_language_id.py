import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenbook.llm.language_id import (
    LanguageModel,
    codewords,
    identify_languages,
    train_language_model,
    run_language_id,
)
from ovenbook.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.texts import documents, generate_text, read_table_rows, write_corpus

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages, each with its own ten-letter alphabet.
ALPHABETS = {
    f"x{index:02d}": "".join(random.Random(index).sample(string.ascii_lowercase, 10))
    for index in range(12)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 80, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(12)
    ]
    return train_language_model(
        create_literal_df(
            spark,
            [*rows, rows[0], (None, "x00"), ("1", "digits"), ("ab", None)],
            LABELLED_SCHEMA,
        )
    )


def test_classifies_held_out_documents(spark, realistic_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows(realistic_dir)}
    rows = run_language_id(spark, realistic_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    rows = [
        (
            row["doc_id"],
            row["text"],
            "wrong" if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 else row["lang"],
            None,
        )
        for row in read_table_rows(small_dir)
    ]
    assert_same_rows(
        run_language_id(spark, write_corpus(tmp_path, rows)),
        run_language_id(spark, small_dir),
    )


def test_classifies_many_languages_with_random_output_code(spark, model):
    assert model.languages == list(ALPHABETS)
    rows = [
        (generate_text(seed, 20, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(100, 110)
    ]
    predictions = identify_languages(
        create_literal_df(spark, rows, LABELLED_SCHEMA), model
    )
    assert predictions.filter("lang_pred != lang OR ambiguous").isEmpty()


def test_classifies_edge_case_texts(spark, model):
    alphabet_a, alphabet_b = (ALPHABETS[lang] for lang in ("x01", "x02"))
    mixed_text = (
        f"{generate_text(1, 200, alphabet_a)} {generate_text(2, 200, alphabet_b)}"
    )
    mostly_b_text = generate_text(1, 9000, alphabet_a) + generate_text(
        2, 90_000, alphabet_b
    )
    docs = documents(
        spark, [None, "", "12 + 34", mixed_text, mostly_b_text], [None] * 5
    ).withColumn("score", F.lit("own"))
    *no_letter_rows, mixed_row, mostly_b_row = (
        identify_languages(docs, model)
        .select("lang_pred", "score", "ambiguous")
        .collect()
    )
    assert no_letter_rows == [("und", 0.0, True)] * 3
    assert mixed_row.ambiguous and mixed_row.lang_pred in ("x01", "x02")
    assert mostly_b_row.lang_pred == "x02" and not mostly_b_row.ambiguous


@pytest.mark.parametrize("languages, flips", [(4, 1), (5, 3), (12, 5), (100, 8)])
def test_output_code_corrects_bit_flips(languages, flips):
    code = codewords(languages)
    corrupted = code * np.where(np.arange(code.shape[1]) < flips, -1, 1)
    decoder = LanguageModel([], code, np.zeros(0), np.ones(code.shape))
    assert (decoder.losses(corrupted).argmin(axis=1) == np.arange(languages)).all()


def test_handles_zero_one_and_too_many_languages(spark, tmp_path):
    assert run_language_id(spark, write_corpus(tmp_path, [])).count() == 0
    docs = create_literal_df(
        spark, [("some text", "en"), ("ein Text", "de")], LABELLED_SCHEMA
    )
    for train_lang, expected in (("none", ("und", 0.0)), ("en", ("en", 1.0))):
        predictions = identify_languages(
            docs, train_language_model(docs.filter(F.col("lang") == train_lang))
        )
        assert predictions.select("lang_pred", "score").collect() == [expected] * 2
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(docs, max_languages=1)
