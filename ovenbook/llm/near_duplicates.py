"""Group near-duplicate documents into connected components, linking shingle sets at least ``percent`` % similar.

Identical sets are first deduplicated into one node. MinHash LSH buckets similar nodes, odd sketches filter the
candidate pairs, and every edge is verified on the full sets. Only the components are needed, so the pairs within a
group are never enumerated: each node is linked to its nearest neighbor, and then only pairs that could merge two
components are compared.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import total, unique_column_name
from ovenbook.llm.batches import iter_batch_slices
from ovenbook.llm.bucket_pairs import (
    are_similar,
    find_component_edges,
    nearest_pairs,
    get_unresolved_members,
    merge_buckets,
    build_candidate_tiles,
)
from ovenbook.llm.corpus import (
    KEYS,
    document_keys,
    read_documents,
    to_utf8_bytes,
    expand_struct,
    join_document_results,
)
from ovenbook.llm.odd_sketches import compute_sketch
from ovenbook.llm.private_shingles import count_unshared_shingles
from ovenbook.llm.shingles import shingle_sets
from ovenbook.operators.components import with_components
from ovenbook.operators.joins import Lookup
from ovenbook.sources.scratch import Workspace, materialize

# For unresolved buckets above this size, it is cheaper to prune by unshared shingle counts before comparing pairs.
_LARGE_BUCKET_THRESHOLD = 32


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return one row per document: its keys, ``doc_id``, ``n_rows``, ``n_shingles``, ``component_id`` and ``kept``.

    The first document of each group in ``document_keys`` order is kept, and its id is the ``component_id``.
    Texts with no words, including null and empty ones, never match. Duplicate rows are collapsed into one document
    and counted in ``n_rows``. Texts are compared in full, and no other column is read.

    There are no false positives. The false negative rate is about 1e-6 for pairs exactly at the threshold, and far
    lower for more similar pairs.
    """
    texts = docs.select(*document_keys(), "doc_id", to_utf8_bytes("text").alias("text"))
    with Workspace(docs.sparkSession) as workspace:
        sketch = compute_sketch("text", shingle_words, percent / 100)
        sketches = workspace.table(
            expand_struct(docs.select(*document_keys(), "doc_id", "text"), sketch).drop(
                "text"
            )
        )
        nodes = workspace.table(_deduplicate_shingle_sets(sketches))
        components = _EdgeSearch(
            workspace, nodes, texts, shingle_words, percent
        ).components()

        assignments = nodes.select("node", "digest", "first").join(
            components.drop("n_shingles"), "node", "left"
        )
        canonical_docs = (
            assignments.dropna(subset="component")
            .groupBy("component")
            .agg(F.min("first").alias("leader"))
        )
        resolved = Lookup(canonical_docs, "component").join(
            assignments.withColumn("component", F.coalesce("component", "node"))
        )
        unique_docs = sketches.groupBy(*KEYS, "doc_id", "n_shingles", "digest").agg(
            F.count("*").alias("n_rows")
        )
        doc_key = F.struct(*KEYS, "doc_id")
        canonical_key = F.coalesce("leader", "first", doc_key)
        result_cols = canonical_key["doc_id"].alias("component_id"), (
            canonical_key == doc_key
        ).alias("kept")
        return materialize(
            unique_docs.join(resolved, "digest", "left").select(
                *unique_docs.drop("digest").columns, *result_cols
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving the input columns."""
    canonical_docs = near_duplicate_groups(docs, shingle_words, percent).filter("kept")
    temp_col = unique_column_name(docs, "kept")
    deduped = (
        join_document_results(docs, canonical_docs.select(*KEYS, "kept"), temp_col)
        .filter(F.col(temp_col).isNotNull())
        .drop(temp_col)
    )
    return (
        deduped
        if canonical_docs.filter("n_rows > 1").isEmpty()
        else deduped.dropDuplicates(["doc_id", "text"])
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir), shingle_words=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, along with its ``first`` document."""
    first_doc = F.min(F.struct(*KEYS, "doc_id")).alias("first")
    shared_cols = (
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0").groupBy("digest").agg(first_doc, *shared_cols)
    )
    return distinct_sets.withColumn("node", F.monotonically_increasing_id())


class _EdgeSearch:
    """Find similarity edges between nodes that share an LSH bucket."""

    def __init__(
        self,
        workspace: Workspace,
        nodes: DataFrame,
        texts: DataFrame,
        shingle_words: int,
        percent: int,
    ) -> None:
        self._work = workspace
        self._shingle_words = shingle_words
        self._percent = percent
        self._members = workspace.table(_find_shared_buckets(nodes))
        candidates = nodes.join(self._members.select("node").distinct(), "node")
        candidates = candidates.select("first.*", "node", "n_shingles", "sketch").drop(
            "doc_id"
        )
        self._nodes = workspace.table(
            texts.join(candidates.hint("shuffle_hash"), list(KEYS)).dropDuplicates(
                list(KEYS)
            )
        )

    def components(self) -> DataFrame:
        """Compute connected components, returning ``node``, ``n_shingles`` and ``component``."""
        members = self._members.join(self._nodes.select("node", "sketch"), "node")
        edges = self._confirmed(nearest_pairs(members, self._percent))
        initial_components = with_components(
            self._nodes.select("node", "n_shingles"), "node", edges
        )

        tiles = build_candidate_tiles(
            self._still_open(initial_components), self._percent
        )
        enriched_tiles = tiles.join(initial_components, "node").join(
            self._nodes.select("node", "sketch", "text"), "node"
        )
        cross_edges = find_component_edges(
            enriched_tiles, self._shingle_words, self._percent
        )
        return with_components(
            initial_components.withColumnRenamed("component", "part"),
            "part",
            cross_edges,
        ).drop("part")

    def _still_open(self, components: DataFrame) -> DataFrame:
        """Return members of buckets that span multiple components, pruning those with too few shared shingles.

        Boilerplate puts many dissimilar texts in one bucket. Unshared shingle counts rule them out without
        pairwise comparisons.
        """
        members = get_unresolved_members(
            self._work.table(
                self._members.select("bucket", "node").join(components, "node")
            )
        )
        in_large_bucket = F.col("size") > _LARGE_BUCKET_THRESHOLD
        n_shingles = F.col("n_shingles")
        nodes_to_check = (
            members.filter(in_large_bucket).select("node", n_shingles).distinct()
        )
        (total_shingles,) = nodes_to_check.agg(total(n_shingles)).first()
        unshared = count_unshared_shingles(
            self._nodes.select("node", "text").join(nodes_to_check, "node"),
            self._shingle_words,
            total_shingles,
        )

        with_counts = members.filter(in_large_bucket).join(unshared, "node", "left")
        with_counts = with_counts.withColumn(
            "n_shared", n_shingles - F.zeroifnull("n_private")
        ).drop("n_private")
        eligible = merge_buckets(
            self._work.table(
                with_counts.filter(
                    100 * F.col("n_shared") >= self._percent * n_shingles
                )
            )
        )
        candidates = eligible.unionByName(
            members.filter(~in_large_bucket).withColumn("n_shared", n_shingles)
        )
        return get_unresolved_members(
            self._work.table(
                candidates.join(self._nodes.select("node", "sketch"), "node")
            )
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        shingle_words = self._shingle_words
        percent = self._percent

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_batch_slices(batch["text"], 2**20):
                    pair_texts = (
                        batch["text"][row_slice].to_pylist()
                        + batch["other_text"][row_slice].to_pylist()
                    )
                    sets = shingle_sets(pair_texts, shingle_words)
                    is_similar = [
                        are_similar(*pair, percent)
                        for pair in zip(sets, sets[len(sets) // 2 :])
                    ]
                    yield batch[row_slice].select(["node", "other"]).filter(
                        pa.array(is_similar, pa.bool_())
                    )

        texts = self._nodes.select("node", "text")
        with_texts = pairs.join(texts, "node").join(
            texts.toDF("other", "other_text"), "other"
        )
        return self._work.table(
            with_texts.mapInArrow(verify_pairs, "node bigint, other bigint")
        )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's ``size`` and ``first`` node.

    Similar nodes collide in many bands, so buckets with identical members are deduplicated.
    """
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("company"),
    )
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "first", "company")
        .agg(F.min("bucket").alias("bucket"))
    )
    return members.join(distinct_buckets.drop("company").hint("shuffle_hash"), "bucket")
