"""Write a corpus as token sequences in training order, so that a trainer can read the shards sequentially.

Documents are concatenated and split into fixed-length sequences. A keyed permutation assigns each sequence a slot
without a global sort, and each range of slots forms a shard written by one task.
"""

import math
import uuid
import zlib
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbook.functions.columns import integer_divide
from ovenbook.llm.batches import flatten_binary_array, run_start_mask
from ovenbook.llm.corpus import read_documents
from ovenbook.llm.feistel import FeistelPermutation
from ovenbook.llm.packed_tokens import TokenPacker
from ovenbook.llm.shard_files import MANIFEST, ShardLayout, write_shard
from ovenbook.llm.tokenization import resolve_tokenizer_path
from ovenbook.sources.files import Folder
from ovenbook.sources.literals import create_literal_df
from ovenbook.sources.scratch import Workspace, scratch_path

_INDEX_SCHEMA = (
    "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens bigint, crc32 bigint, "
    "doc_ids array<bigint>"
)
_HASH_RANGE_BITS = 16


def write_training_shards(
    docs: DataFrame,
    packer: TokenPacker,
    output_dir: str,
    sequence_tokens: int = 2048,
    shard_sequences: int = 2048,
    seed: int = 0,
    waves: int = 4,
) -> DataFrame:
    """Write all texts to shards in ``output_dir`` and return the index stored with them, one row per sequence.

    Every row is written, including duplicates and rows with a null ID. A null or empty text becomes a single
    end-of-text token, which is also used to pad the one partial sequence. The files depend only on the rows and the
    ``seed``, not on row order or partitioning. Empty input produces a manifest with no shards.

    Shards are written in ``waves`` batches, so shuffle files hold only one batch's tokens at a time. The manifest is
    written last. A directory that already has one raises ``FileExistsError``; otherwise the write is safe to retry.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, output_dir)
    if target.holds(MANIFEST):
        raise FileExistsError(f"{output_dir} already holds training shards")
    index_path = f"{target.path}/index-{uuid.uuid4().hex}"
    with Workspace(spark) as workspace:
        tokens = docs.select(
            F.col("doc_id").cast("bigint"), packer.packed("text").alias("tokens")
        )
        with_offsets, token_count = _assign_token_offsets(
            workspace, tokens, packer.token_type.itemsize, seed
        )
        layout = ShardLayout(
            token_count,
            sequence_tokens,
            shard_sequences,
            packer.token_type.str,
            packer.end_of_text,
            seed,
        )
        chunks = _split_into_sequences(with_offsets, layout)
        shards_per_wave = max(1, math.ceil(layout.shards / waves))
        for first_shard in range(0, max(1, layout.shards), shards_per_wave):
            wave_chunks = chunks.filter(
                F.col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            )
            index_rows = workspace.table(
                _write_shards(
                    wave_chunks.repartitionById(shards_per_wave, "shard"),
                    layout,
                    target.uri(),
                )
            )
            index_rows.write.parquet(index_path, mode="append")
    target.add_json(MANIFEST, asdict(layout))
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_path)


def run_training_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranks: str | None = None,
) -> DataFrame:
    """Write the documents as shuffled sequences of 2,048 tokens and return the index of sequence locations."""
    packer = TokenPacker(ranks or resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return write_training_shards(
        read_documents(spark, data_dir), packer, output or scratch_path(spark, "shards")
    )


def _assign_token_offsets(
    workspace: Workspace, tokens: DataFrame, token_bytes: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the documents with global ``start`` and ``stop`` token offsets in hash order, and the total token count.

    Running sums are computed within 65,536 hash ranges, so only the range totals are collected to the driver.
    """
    doc_length = integer_divide(F.octet_length("tokens"), token_bytes)
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "tokens")
    running_window = (
        Window.partitionBy("stretch")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hashed = tokens.withColumns(
        {"draw": doc_hash, "stretch": F.shiftright(doc_hash, 64 - _HASH_RANGE_BITS)}
    )
    local_offsets = workspace.table(
        hashed.withColumn("stop", F.sum(doc_length).over(running_window)).drop("draw")
    )

    range_totals = (
        local_offsets.groupBy("stretch")
        .agg(F.max("stop").alias("size"))
        .toArrow()
        .sort_by("stretch")
    )
    sizes = range_totals["size"].to_numpy()
    range_starts = zip(
        range_totals["stretch"].to_pylist(), (sizes.cumsum() - sizes).tolist()
    )
    range_offsets = create_literal_df(
        tokens.sparkSession, range_starts, "stretch bigint, shift bigint"
    )
    joined = local_offsets.join(F.broadcast(range_offsets), "stretch")
    stop = F.col("shift") + F.col("stop")
    return joined.select(
        "doc_id", "tokens", (stop - doc_length).alias("start"), stop.alias("stop")
    ), int(sizes.sum())


def _split_into_sequences(docs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split each document into one chunk per ``sequence`` it overlaps, with that sequence's ``slot`` and ``shard``."""
    permutation = FeistelPermutation(layout.sequences, layout.seed)
    seq_len = layout.sequence_tokens
    token_bytes = layout.stride // seq_len

    @F.arrow_udf("bigint")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation(sequence_ids.to_numpy()))

    sequence_ids = F.sequence(
        integer_divide(F.col("start"), seq_len),
        integer_divide(F.col("stop") - 1, seq_len),
    )
    start = F.greatest("start", F.col("sequence") * seq_len)
    stop = F.least("stop", (F.col("sequence") + 1) * seq_len)
    chunk_tokens = F.substring(
        "tokens",
        (start - F.col("start")) * token_bytes + 1,
        (stop - start) * token_bytes,
    )
    chunks = docs.withColumn("sequence", F.explode(sequence_ids)).select(
        "doc_id", "sequence", "start", chunk_tokens.alias("tokens")
    )
    # Mark the UDF as nondeterministic so that Catalyst does not re-evaluate it for a filter on its result.
    with_slots = chunks.withColumn(
        "slot", assign_slots.asNondeterministic()("sequence")
    )
    return with_slots.withColumn(
        "shard", integer_divide(F.col("slot"), layout.shard_sequences).cast("int")
    )


def _write_shards(chunks: DataFrame, layout: ShardLayout, folder_uri: str) -> DataFrame:
    def write_and_index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("slot", "ascending"), ("start", "ascending")])
        sequence_starts = np.flatnonzero(run_start_mask(shard["slot"].to_numpy()))
        row_offsets = np.append(sequence_starts, len(shard)).astype(np.int32)
        data, byte_offsets = flatten_binary_array(shard["tokens"].combine_chunks())
        sequences = np.full(
            (len(sequence_starts), layout.sequence_tokens),
            layout.padding,
            layout.token_type,
        )
        token_counts = np.diff(byte_offsets[row_offsets]) // sequences.itemsize
        sequences[np.arange(layout.sequence_tokens) < token_counts[:, None]] = (
            data.view(layout.token_type)
        )
        write_shard(folder_uri, shard["shard"][0].as_py(), sequences)
        return pa.table(
            {
                name: shard[name].take(sequence_starts).cast(pa.int64())
                for name in ("slot", "sequence", "shard")
            }
            | {
                "byte_offset": np.arange(len(sequence_starts)) * layout.stride,
                "n_tokens": token_counts,
                "crc32": list(map(zlib.crc32, sequences)),
                "doc_ids": pa.ListArray.from_arrays(
                    row_offsets, shard["doc_id"].combine_chunks()
                ),
            }
        )

    return chunks.groupBy("shard").applyInArrow(write_and_index_shard, _INDEX_SCHEMA)
