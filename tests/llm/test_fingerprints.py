import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenbook.llm.fingerprints import Fingerprinter, bin_minima, densify
from ovenbook.llm.shingles import shingle_hashes, shingle_sets
from ovenbook.sources.literals import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    get_shingles,
)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "a b a b a b a b a b", generate_text(1, 40)]
)
def test_hashed_and_exact_shingle_counts_match_reference(text):
    (exact_shingles,) = shingle_sets([text.encode()], 4)
    assert (
        len(set(shingle_hashes(text.encode(), 4)))
        == len(exact_shingles)
        == len(get_shingles(text, 4))
    )


def test_densification_preserves_filled_bins_and_fills_empty_bins_uniformly():
    hashes = np.array([1 << 58, 2 << 58, 3 << 58, 1 << 63], np.uint64)
    minima = bin_minima(np.append(hashes, hashes + 1), 1024)
    samples = densify(minima)
    assert (samples[hashes >> 54] == hashes).all()
    unique_hashes, counts = np.unique(samples, return_counts=True)
    assert (unique_hashes == hashes).all() and counts.min() > 200


@pytest.mark.parametrize("bits, words", [(1, 300), (4, 300), (4, 14), (8, 2000)])
def test_similarity_estimates_jaccard_without_bias(spark, bits, words):
    texts = [generate_text(seed, words) for seed in range(120)]
    pairs = [
        (text, apply_random_edits(text, seed, 1 + seed % (words // 7)))
        for seed, text in enumerate(texts)
    ]
    shingle_pairs = [
        (get_shingles(left, 5), get_shingles(right, 5)) for left, right in pairs
    ]
    exact_jaccard = np.array(
        [len(left & right) / len(left | right) for left, right in shingle_pairs]
    )

    fingerprinter = Fingerprinter(bits=bits)
    df = create_literal_df(spark, pairs, "one string, other string").coalesce(1)
    errors = (
        np.ravel(
            df.select(
                fingerprinter.likeness(
                    fingerprinter.of("one"), fingerprinter.of("other")
                )
            ).collect()
        )
        - exact_jaccard
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    fingerprinter = Fingerprinter()
    id_col = F.col("id")
    similarity = fingerprinter.likeness(
        fingerprinter.of(id_col.cast("string")),
        fingerprinter.of((id_col + 1).cast("string")),
    )
    assert spark.range(200, numPartitions=1).agg(F.max(similarity)).first()[0] < 0.1


def test_fingerprints_edge_case_texts(spark):
    long_text = generate_text(2, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        long_text[: len(long_text) // 2] + generate_text(3, 100_000),
    ]
    docs = documents(spark, texts, [None] * len(texts)).withColumn(
        "Fingerprint", F.lit(1)
    )
    result = Fingerprinter().add_to(docs)
    assert result.columns == ["doc_id", "text", "fingerprint"]
    fingerprints = [bytes(row.fingerprint) for row in result.collect()]
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] == bytes(128)
    assert (
        fingerprints[3] == fingerprints[4]
        and fingerprints[-3] == fingerprints[-2] != fingerprints[-1]
    )
    assert Fingerprinter().add_to(docs.limit(0)).count() == 0


def test_similarity_of_identical_and_null_fingerprints(spark):
    fingerprinter = Fingerprinter()
    fingerprint = F.lit(bytes(range(128, 256)))
    result = spark.range(1).select(
        fingerprinter.likeness(fingerprint, fingerprint),
        fingerprinter.likeness(fingerprint, F.lit(None).cast("binary")),
    )
    assert tuple(result.first()) == (1.0, None)


def test_rejects_settings_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        Fingerprinter(bins=100, bits=3)
