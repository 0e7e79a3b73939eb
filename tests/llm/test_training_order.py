import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ovenbook.llm.feistel import FeistelPermutation
from ovenbook.llm.packed_tokens import TokenPacker
from ovenbook.llm.shard_files import read_sequences
from ovenbook.llm.tokenization import BYTE_LEVEL_PATTERN, resolve_tokenizer_path
from ovenbook.llm.training_order import write_training_shards
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    "<|endoftext|>",
    "z" * 20_000,
    generate_text(0, 9000),
    *(generate_text(seed, seed) for seed in range(60)),
]


@pytest.fixture(scope="module")
def packer():
    return TokenPacker(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(packer):
    return tiktoken.Encoding(
        "test",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=packer.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, TEXTS, [None] * 18 + list(range(len(TEXTS) - 18))
    ).withColumn("tokens", F.lit("own"))


@pytest.fixture(scope="module")
def written(docs, packer, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    index = write_training_shards(
        docs, packer, str(shard_dir), sequence_tokens=64, shard_sequences=100, waves=2
    )
    return shard_dir, index.orderBy("slot").collect()


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(FeistelPermutation(size, 3)(np.arange(size))) == list(range(size))


def test_permutation_is_pseudorandom_and_determined_by_seed():
    indices = np.arange(10_000)
    first, second = (FeistelPermutation(len(indices), seed)(indices) for seed in (1, 2))
    assert (
        np.abs(
            np.corrcoef([indices, first, np.roll(first, 1), second]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert (FeistelPermutation(len(indices), 1)(indices[77:80]) == first[77:80]).all()
    assert len(set(FeistelPermutation(2**50 + 1)(indices))) == len(indices)


def test_shards_contain_each_document_exactly_once(written, packer, encoding):
    shard_dir, index = written
    sequences = list(read_sequences(str(shard_dir)))
    assert (
        [row.slot for row in index]
        == list(range(len(sequences)))
        != [row.sequence for row in index]
    )
    stream = np.concatenate(
        [
            sequences[row.slot][: row.n_tokens]
            for row in sorted(index, key=lambda row: row.sequence)
        ]
    )
    *encoded_docs, remainder = np.split(
        stream, np.flatnonzero(stream == packer.end_of_text) + 1
    )
    assert Counter(
        encoding.decode(ids[:-1].tolist()) for ids in encoded_docs
    ) == Counter(text or "" for text in TEXTS)
    assert not len(remainder) and sum(row.n_tokens < 64 for row in index) <= 1
    assert encoding.encode_ordinary(generate_text(0, 9000)) in [
        ids[:-1].tolist() for ids in encoded_docs
    ]


def test_index_offsets_have_fixed_stride_and_reads_resume_from_any_slot(written):
    shard_dir, index = written
    for row in index:
        assert (row.shard, row.byte_offset) == (row.slot // 100, row.slot % 100 * 128)
        assert (
            zlib.crc32(
                (shard_dir / f"shard-{row.shard:08d}.bin").read_bytes()[
                    row.byte_offset :
                ][:128]
            )
            == row.crc32
        )
    for slot in (1, 100, 257, len(index), len(index) + 500):
        assert list(map(zlib.crc32, read_sequences(str(shard_dir), slot))) == [
            row.crc32 for row in index[slot:]
        ]


def test_output_is_independent_of_partitioning_and_interrupted_runs(
    written, docs, packer, tmp_path
):
    (tmp_path / "shard-00000000.bin").write_bytes(b"left by a stopped run")
    write_training_shards(
        docs.repartition(5),
        packer,
        str(tmp_path),
        sequence_tokens=64,
        shard_sequences=100,
        waves=1,
    )
    first, second = (
        {file.name: file.read_bytes() for file in path.glob("*.bin")}
        for path in (written[0], tmp_path)
    )
    assert first == second
    with pytest.raises(FileExistsError):
        write_training_shards(docs, packer, str(tmp_path))


def test_empty_table_has_no_sequences(spark, packer, tmp_path):
    assert (
        write_training_shards(documents(spark, []), packer, str(tmp_path)).count() == 0
    )
    assert not list(read_sequences(str(tmp_path)))
