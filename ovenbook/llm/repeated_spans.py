"""Exact substring deduplication across the corpus, using suffix arrays.

A *window* is a substring of ``length`` bytes within one text. A byte is removed if it lies in a window that also
occurs earlier: in a document with a lower ``doc_id``, or at a lower offset in the same document.

1. Split each distinct text into segments with ``anchors``. A segment with a unique anchor cannot contain a duplicate.
2. Deduplicate identical segments, keeping the earliest, so that each distinct segment is sorted only once.
3. Partition the segments by anchor, which puts identical windows in the same shard. Each task builds its shard's
   suffix array by external induced sorting and uses it to find the first occurrence of each window.
4. Mark all other windows in these segments as duplicates.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbook.functions.columns import total, unique_column_name
from ovenbook.llm.anchors import MIN_WINDOW_BYTES, extract_anchored_segments
from ovenbook.llm.batches import iter_batch_slices
from ovenbook.llm.corpus import (
    KEYS,
    document_keys,
    read_documents,
    to_utf8_bytes,
    join_document_results,
)
from ovenbook.llm.first_windows import SCHEMA, first_windows
from ovenbook.llm.spill import SpillAllocator
from ovenbook.operators.joins import Lookup
from ovenbook.operators.spreading import get_task_count
from ovenbook.sources.scratch import Workspace, checkpoint, materialize

WINDOW_BYTES = 100
_MAX_WINDOW_BYTES = 4096
_MIN_HOT_ANCHOR_BYTES = 2**16


def find_repeated_spans(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    shard_bytes: int = 8 * 2**20,
    spill: SpillAllocator | None = None,
) -> DataFrame:
    """Add a ``spans`` column: the maximal byte ranges to remove from each text, as sorted (``start``, ``stop``) pairs.

    Windows may overlap and are matched against the original input. Null, empty and short texts have no spans. Null and
    duplicate ids are ordered by ``document_keys``; duplicate rows count as one document and get the same spans.

    Each shard holds about ``shard_bytes``. By default, its queues spill to the shared checkpoint directory. If that is
    not mounted on the executors, as with HDFS, the queues stay in memory and use about 25 bytes per byte of shard data.
    """
    if not MIN_WINDOW_BYTES <= length <= _MAX_WINDOW_BYTES:
        raise ValueError(
            f"length must be from {MIN_WINDOW_BYTES} to {_MAX_WINDOW_BYTES}"
        )
    texts = docs.select("doc_id", "text")
    with Workspace(docs.sparkSession) as workspace:
        duplicate_spans = workspace.table(_find_exact_duplicate_spans(texts, length))
        candidates = _find_candidate_segments(
            workspace,
            join_document_results(texts, duplicate_spans, "copy").filter(
                "copy IS NULL"
            ),
            length,
        )
        segments = _get_first_occurrences(
            _extract_segment_bytes(texts, candidates, length), "anchor", "content"
        )
        segments, metrics = workspace.table_measuring(
            segments, bytes=total(F.octet_length("content"))
        )
        num_shards = max(
            get_task_count(docs.sparkSession), math.ceil(metrics["bytes"] / shard_bytes)
        )
        regular_segments, hot_segments = _split_hot_anchors(
            workspace,
            segments,
            max(metrics["bytes"] / num_shards, _MIN_HOT_ANCHOR_BYTES),
        )

        process_shard = partial(
            first_windows,
            length=length,
            spill=spill or SpillAllocator(workspace.folder.mount_path()),
        )
        sharded = regular_segments.repartition(
            num_shards, "anchor"
        ).sortWithinPartitions(*KEYS, "start")
        first_ranges = sharded.mapInArrow(process_shard, SCHEMA).union(
            _firsts_in_crowds(hot_segments, length)
        )
        first_ranges = workspace.table(
            first_ranges.groupBy(*KEYS).agg(
                F.collect_list(F.array("start", "stop")).alias("firsts")
            )
        )

        candidate_ranges = F.transform(
            "pieces", lambda segment: F.array(segment["start"], segment["stop"])
        )
        spans = _build_removal_spans(
            F.flatten(candidate_ranges),
            F.coalesce(F.flatten("firsts"), F.array()),
            length,
        )
        doc_spans = materialize(
            duplicate_spans.union(
                candidates.join(first_ranges, list(KEYS), "left").select(*KEYS, spans)
            )
        )

    temp_col = unique_column_name(docs, "found")
    return (
        join_document_results(docs, doc_spans, temp_col)
        .withColumn("spans", F.coalesce(F.col(temp_col)["spans"], F.array()))
        .drop(temp_col)
    )


def remove_spans(
    text: Column | str, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside ``spans``. With ``whole_characters``, also drop partial characters."""

    def remove_from_text(text: bytes, spans: list[dict[str, int]]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        parts = [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        return b"".join(
            (
                part.decode(errors="ignore").encode()
                if whole_characters and spans
                else part
            )
            for part in parts
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for rows in iter_batch_slices(texts, 2**20):
                yield pa.array(
                    map(
                        remove_from_text,
                        texts[rows].to_pylist(),
                        spans[rows].to_pylist(),
                    ),
                    pa.binary(),
                )

    return remove_spans_udf(to_utf8_bytes(text), spans)


def remove_repeated_spans(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """Remove repeated spans from ``text``, keeping it valid UTF-8, and add the removed ranges as ``spans``.

    Rows whose entire text is removed are dropped. Null and empty texts are left unchanged.
    """
    docs_with_spans = find_repeated_spans(docs, length)
    deduplicated_text = remove_spans("text", "spans", whole_characters=True).cast(
        "string"
    )
    is_fully_removed = F.exists(
        "spans", lambda span: span["stop"] - span["start"] == F.octet_length("text")
    )
    return docs_with_spans.filter(~is_fully_removed).withColumn(
        "text", F.when(F.col("text").isNotNull(), deduplicated_text)
    )


def run_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document lies in repeated 100-byte windows, with a checksum of the remaining bytes."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return find_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(remove_spans("text", "spans"), 256).alias("kept_sha256"),
    )


def _find_exact_duplicate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return a full-text span for each exact duplicate of an earlier document, since all its windows are repeats."""
    size = F.octet_length("text")
    digest = F.unhex(F.sha2("text", 256))
    hashed = checkpoint(
        texts.filter(size >= length).select(
            *document_keys(), size.alias("stop"), digest.alias("digest")
        )
    )
    groups = hashed.groupBy("digest").agg(
        F.min(F.struct(*KEYS)).alias("first"), F.count("*").alias("count")
    )
    duplicates = (
        Lookup(groups.filter("count > 1"), "digest")
        .join(hashed, "inner")
        .filter(F.struct(*KEYS) != F.col("first"))
    )
    return duplicates.select(
        *KEYS, F.array(F.struct(F.lit(0).alias("start"), "stop")).alias("spans")
    ).distinct()


def _find_candidate_segments(
    workspace: Workspace, texts: DataFrame, length: int
) -> DataFrame:
    """Collect each document's segments whose anchor occurs more than once in the corpus into a ``pieces`` column."""
    with Workspace(texts.sparkSession) as temp_workspace:
        # Materialize so a retry cannot pick different representatives (``speaks``), which depend on a task's row order.
        segments = temp_workspace.table(extract_anchored_segments(texts, length))
        representatives = segments.filter("speaks").withColumn(
            "speakers", F.count("*").over(Window.partitionBy("anchor"))
        )
        candidates = (
            representatives.filter("repeated OR speakers > 1")
            .drop("speakers")
            .union(segments.filter("NOT speaks"))
        )
        return workspace.table(
            candidates.groupBy(*KEYS).agg(
                F.collect_set(F.struct("start", "stop", "anchor")).alias("pieces")
            )
        )


def _extract_segment_bytes(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of each candidate segment. Spark's ``substring`` would copy the whole text per segment."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], 2**20):
                texts, segment_lists = (
                    batch["text"][rows].to_pylist(),
                    batch["pieces"][rows],
                )
                doc_indices = np.arange(len(segment_lists)).repeat(
                    segment_lists.value_lengths().to_numpy()
                )
                starts, stops, anchors = segment_lists.flatten().flatten()
                byte_ranges = zip(
                    doc_indices.tolist(),
                    starts.to_numpy().tolist(),
                    (stops.to_numpy() + length - 1).tolist(),
                )
                contents = pa.array(
                    [
                        texts[doc_index][start:end]
                        for doc_index, start, end in byte_ranges
                    ],
                    pa.binary(),
                )
                keys = {key: batch[key][rows].take(doc_indices) for key in KEYS}
                yield pa.record_batch(
                    keys | {"start": starts, "anchor": anchors, "content": contents}
                )

    keyed_texts = texts.select(*document_keys(), to_utf8_bytes("text").alias("text"))
    schema = "doc_key bigint, text_key bigint, start int, anchor bigint, content binary"
    return keyed_texts.join(candidates.hint("shuffle_hash"), list(KEYS)).mapInArrow(
        slice_segments, schema
    )


def _get_first_occurrences(occurrences: DataFrame, *group_cols: str) -> DataFrame:
    return (
        occurrences.groupBy(*group_cols)
        .agg(F.min(F.struct(*KEYS, "start")).alias("place"))
        .select("place.*", *group_cols)
    )


def _split_hot_anchors(
    workspace: Workspace, pieces: DataFrame, limit: float
) -> tuple[DataFrame, DataFrame]:
    """Split segments into (regular, hot) by anchor. Hot anchors would overflow a shard, so shards outnumber them."""
    anchor_sizes = pieces.groupBy("anchor").agg(
        F.sum(F.octet_length("content")).alias("load")
    )
    hot_anchors = F.broadcast(
        workspace.table(anchor_sizes.filter(F.col("load") > limit).select("anchor"))
    )
    return pieces.join(hot_anchors, "anchor", "anti"), pieces.join(
        hot_anchors, "anchor", "semi"
    )


def _firsts_in_crowds(pieces: DataFrame, length: int) -> DataFrame:
    """Find first occurrences for hot anchors, exploding their many segments into individual windows to avoid skew."""
    offsets = F.explode(F.sequence(F.lit(0), F.octet_length("content") - length))
    windows = pieces.repartition(get_task_count(pieces.sparkSession), *KEYS).withColumn(
        "offset", offsets
    )
    digest = F.unhex(
        F.left(
            F.sha2(F.substring("content", F.col("offset") + 1, length), 256), F.lit(32)
        )
    )
    occurrences = windows.select(
        *KEYS, (F.col("start") + F.col("offset")).alias("start"), digest.alias("digest")
    )
    return _get_first_occurrences(occurrences, "digest").select(
        *KEYS, "start", (F.col("start") + 1).alias("stop")
    )


def _build_removal_spans(
    candidates: Column, first_ranges: Column, length: int
) -> Column:
    """Return the byte spans of windows starting in ``candidates`` but not ``first_ranges``, both flat range lists."""

    def is_covered(ranges: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the sorted bounds that fall within any of the half-open ranges."""
        num_started, num_stopped = (
            np.sort(ranges[side::2]).searchsorted(bounds, "right") for side in (0, 1)
        )
        return num_started > num_stopped

    def build_document_spans(
        candidates: pa.ListScalar, first_ranges: pa.ListScalar
    ) -> list[tuple[int, int]]:
        candidates = candidates.values.to_numpy()
        first_ranges = first_ranges.values.to_numpy()
        spans = []
        bounds = np.sort(np.concatenate([candidates, first_ranges]))
        repeat_indices = np.flatnonzero(
            is_covered(candidates, bounds) & ~is_covered(first_ranges, bounds)
        )
        for start, stop in zip(
            bounds[repeat_indices].tolist(),
            (bounds[repeat_indices + 1] + length - 1).tolist(),
        ):
            spans.append(
                (spans.pop()[0] if spans and start <= spans[-1][1] else start, stop)
            )
        return spans

    @F.arrow_udf("array<struct<start: int, stop: int>>")
    def build_spans_udf(candidates: pa.Array, first_ranges: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        return pa.array(
            list(map(build_document_spans, candidates, first_ranges)), arrow_type
        )

    return build_spans_udf(candidates, first_ranges)
