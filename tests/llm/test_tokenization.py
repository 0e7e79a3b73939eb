import hashlib
import json
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ovenbook.llm.bpe_trie import MergeTable
from ovenbook.llm.tokenization import (
    BpeCodec,
    ChunkEncoder,
    run_bpe_round_trip,
    resolve_tokenizer_path,
)
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

EDGE_CASE_FRAGMENTS = [
    *"ab sS't\n\r\t.1é́Σİß中😀  　\x1c\x85\0µÿ²",
    "<|endoftext|>",
    "'ll",
    "  ",
    "</w>",
]


def apply_merges_sequentially(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(deadline=None, max_examples=200, database=None)
@given(st.integers(), st.sets(st.text("ab", max_size=14), max_size=25))
def test_trie_encoding_matches_sequential_merges(seed, words):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    for _ in range(25):
        left, right = (min(rng.sample(tokens, 2), key=len) for _ in range(2))
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    actual = {
        word: [tokens[token_id] for token_id in ids]
        for word, ids in MergeTable("ab", merges).encode(words)
    }
    assert actual == {word: apply_merges_sequentially(word, merges) for word in words}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_matches_tokenizers_library_on_edge_cases(spark, name):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *random_texts,
        "a" * 50_000,
        "<|startoftext|><|ENDOFTEXT|>",
        generate_text(1, 20_000),
    ]
    codec = BpeCodec(resolve_tokenizer_path(name))
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    docs = documents(spark, texts, [None] * len(texts)).withColumn(
        "token_ids", F.lit("own")
    )

    actual = (
        codec.add_tokens(docs).select("token_ids", codec.decode("token_ids")).collect()
    )
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert actual == [
        (ids, reference.decode(ids, skip_special_tokens=False)) for ids in expected_ids
    ]
    assert codec.add_tokens(docs.limit(0)).count() == 0
    decoded_invalid_df = spark.range(1).select(
        codec.decode(F.lit([70, -1, 10**6])),
        codec.decode(F.lit(None).cast("array<int>")),
    )
    assert decoded_invalid_df.collect() == [("g", None)]


def test_round_trip_checksums_match_reference_on_realistic_documents(spark, small_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for row in read_table_rows(small_dir):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_same_rows(run_bpe_round_trip(spark, small_dir), expected)


def test_rejects_unsupported_tokenizer():
    spec = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="supported"):
        ChunkEncoder(spec | {"normalizer": {"type": "NFKC"}})
