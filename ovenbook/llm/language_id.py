"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit has a linear classifier over hashed byte n-grams. The predicted
language is the one whose codeword minimizes the loss against the text's bit scores, with each bit weighted by its
reliability for that language (loss-weighted decoding: Escalera, Pujol and Radeva, 2010).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.llm.batches import portions
from ovenbook.llm.corpus import read_documents, to_utf8_bytes, expand_struct
from ovenbook.sources.literals import create_literal_df

UNDETERMINED = "und"
_NGRAM_BYTES = (1, 2, 4)
_BUCKET_BITS = 16
_BLOCK_BYTES = 2**15
_SMOOTHING = 0.01
# Bit scores are roughly +/-1. Shrink them toward 0 as if each text had this many extra zero-weight n-grams.
_PRIOR_NGRAMS = 12
_SHARPNESS = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """Trained model: ``codewords`` and ``reliability`` are (languages, bits); ``weights`` is (n-gram buckets, bits)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def losses(self, scores: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss per language for each row of bit scores."""
        pos_weights = self.reliability * (self.codewords > 0)
        neg_weights = self.reliability * (self.codewords < 0)
        return np.exp(-scores) @ pos_weights.T + np.exp(scores) @ neg_weights.T


def train_language_model(
    docs: DataFrame, max_languages: int = 256, calibration_texts: int = 2000
) -> LanguageModel | None:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``. Return None if there are none.

    N-grams are counted in Spark, and only 65,536 counts per language are collected to the driver. Raises ValueError
    if there are more than ``max_languages`` languages. Bit reliability is estimated on a hash-based sample of about
    ``calibration_texts`` texts per language. Rows are not deduplicated.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", to_utf8_bytes("text").alias("text")
    )
    lang_counts = (
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not lang_counts:
        return None
    lang_rows = [
        (lang, lang_id, calibration_texts / count)
        for lang_id, (lang, count) in enumerate(lang_counts)
    ]
    lang_lookup = create_literal_df(
        docs.sparkSession, lang_rows, "lang string, number int, share double"
    )
    examples = labelled.join(F.broadcast(lang_lookup), "lang")

    codebook = codewords(len(lang_counts))
    weights = _fit_bit_classifiers(_count_ngrams(examples, len(lang_counts)), codebook)
    sample = examples.filter(
        F.pmod(F.xxhash64("text"), F.lit(2**40)) < F.col("share") * 2**40
    )
    return LanguageModel(
        [lang for lang, _ in lang_counts],
        codebook,
        weights,
        _estimate_reliability(sample, codebook, weights),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, min_odds: float = 4.0
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1) and an ``ambiguous`` flag, based only on the full ``text``.

    A prediction is ambiguous if its score is less than ``min_odds`` times the runner-up's. Ties are broken by
    language sort order. If the text is null or has no letters, or ``model`` is None, the prediction is
    ``und`` with score 0 and is flagged as ambiguous.
    """

    def build_result(language: Column, score: Column, ambiguous: Column) -> Column:
        return F.struct(
            language.alias("lang_pred"),
            score.alias("score"),
            ambiguous.alias("ambiguous"),
        )

    fallback = build_result(F.lit(UNDETERMINED), F.lit(0.0), F.lit(True))
    if model is None:
        return expand_struct(docs, fallback)

    @F.arrow_udf("language string, score double, runner_up double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in portions(batches):
            odds = np.exp(-_SHARPNESS * model.losses(_bit_scores(texts, model.weights)))
            sorted_probs = np.sort(
                np.pad(odds / odds.sum(axis=1, keepdims=True), ((0, 0), (1, 0))), axis=1
            )
            fields = [
                pa.array(model.languages).take(odds.argmax(axis=1)),
                sorted_probs[:, -1],
                sorted_probs[:, -2],
            ]
            yield pa.StructArray.from_arrays(fields, ["language", "score", "runner_up"])

    pred = predict_language(to_utf8_bytes("text"))
    result = build_result(
        pred["language"],
        F.round(pred["score"], 6),
        pred["score"] < min_odds * pred["runner_up"],
    )
    return expand_struct(docs, F.when(_has_letter(), result).otherwise(fallback))


def codewords(n_languages: int) -> np.ndarray:
    """Build a +/-1 codebook: exhaustive for up to five languages, otherwise the best separated of 100 random codes."""
    if n_languages <= 5:
        splits = np.arange(1, max(2, 2 ** (n_languages - 1)))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    rng = np.random.default_rng(n_languages)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(n_languages, 1)
        ].max(),
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    return identify_languages(
        docs, train_language_model(docs.filter(~F.col("held_out")))
    ).drop("text", "lang")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in the space-padded text, one block at a time."""
    padded = b" " + text.lower() + b"   "
    four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    masks = np.array([[256**size - 1] for size in _NGRAM_BYTES], np.uint32)
    for start in range(0, len(four_grams), _BLOCK_BYTES):
        ngrams = four_grams[start : start + _BLOCK_BYTES].copy() & masks
        yield (ngrams.ravel() * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)).astype(
            np.intp
        )


def _bit_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each text's mean n-gram weight per bit, clipped so that no single bit dominates the loss."""
    scores = np.zeros((len(texts), weights.shape[1]))
    for row, text in zip(scores, texts.to_pylist()):
        for buckets in _ngram_buckets(text):
            row += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
        row /= len(_NGRAM_BYTES) * (len(text) + 1) + _PRIOR_NGRAMS
    return scores.clip(-1.5, 1.5)


def _count_ngrams(examples: DataFrame, n_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
        for batch in batches:
            for lang_id, text in zip(batch["number"].to_pylist(), batch["text"]):
                for buckets in _ngram_buckets(text.as_py()):
                    np.add.at(counts[lang_id], buckets, 1)
        for lang_id, bucket_counts in counts.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": (lang_id << _BUCKET_BITS) + nonzero,
                    "found": bucket_counts[nonzero],
                }
            )

    partial_counts = examples.select("number", "text").mapInArrow(
        count_partition, "cell bigint, found bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("found").alias("found")).toArrow()
    dense_counts = np.zeros(n_languages << _BUCKET_BITS)
    dense_counts[totals["cell"].to_numpy()] = totals["found"].to_numpy()
    return dense_counts.reshape(n_languages, -1)


def _fit_bit_classifiers(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Fit a linear combination of language log-odds per bit, so each language's mean scores match its codeword."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    log_odds = np.log(
        frequencies + _SMOOTHING * (frequencies.mean(axis=0) + 1 / counts.shape[1])
    )
    basis = np.vstack([log_odds - log_odds.mean(axis=0), np.ones(counts.shape[1])]).T
    coefficients, *_ = np.linalg.lstsq(frequencies @ basis, codebook, rcond=1e-6)
    return np.ascontiguousarray(basis @ coefficients, np.float32)


def _estimate_reliability(
    sample: DataFrame, codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each bit classifier's accuracy per language, normalized to sum to 1 for each language."""

    def count_correct_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        correct = np.zeros(codebook.shape, np.int64)
        for batch in batches:
            lang_ids = batch["number"].to_numpy()
            np.add.at(
                correct,
                lang_ids,
                _bit_scores(batch["text"], weights) * codebook[lang_ids] > 0,
            )
        yield pa.record_batch(
            {"cell": np.arange(codebook.size), "right": correct.ravel()}
        )

    partial_counts = sample.select("number", "text").mapInArrow(
        count_correct_bits, "cell bigint, right bigint"
    )
    smoothed_counts = np.ones(codebook.shape)
    for cell, n_correct in partial_counts.groupBy("cell").sum("right").collect():
        smoothed_counts.flat[cell] += n_correct
    return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
