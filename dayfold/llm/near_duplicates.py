"""Near-duplicate document clustering using a multi-index Hamming join on MinHash signatures.

Identical texts are deduplicated into one *node*. Nodes with the same index key share a *bucket*, and get an edge if
their full shingle sets are similar enough. Only connected components are needed, so pairs are never enumerated:

1. Compare each node with the first node in each of its buckets. This fully resolves buckets of two, and
   connects most of a near-duplicate cluster of any size in linear time.
2. Compare the remaining pairs that share a bucket but belong to different components. Tasks search them in
   *tiles* of bounded byte size. Pairs within a bucket's largest component are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)

from dayfold.llm.components import connected_components
from dayfold.llm.minhash import HammingIndex, extract_shingles
from dayfold.llm.repeated_rows import join_and_mark_first
from dayfold.llm.tables import (
    DIGEST_COLUMNS,
    ScratchSpace,
    doc_id_sort_key,
    text_digest,
    make_unique_column_names,
    text_or_empty,
    expand_struct,
)
from dayfold.llm.tasks import make_text_udf

_DOCUMENT_KEY = ["rank", *DIGEST_COLUMNS]
_SIGNATURE_DDL = "n_shingles long, signature array<long>"
# Per-node overhead added to the text size when sizing tiles. This limits the number of short texts per tile.
_NODE_BYTES = 1000


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: HammingIndex | None = None,
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``kept``.

    Shingles are n-grams of ``shingle_words`` words, split on ASCII whitespace and ASCII-lowercased; a shorter
    text is one shingle. Two documents match if the Jaccard similarity of their full shingle sets is at least
    ``similarity``. There are no false positives, and no false negatives for signatures within the index's radius.
    The default index misses fewer than one in ten million pairs at the similarity threshold.

    Null, empty and blank texts never match and are always kept. Every other component keeps one row, chosen by
    smallest id and then digest, even if that row is duplicated. ``component_id`` is null if no row in the component
    has an id. ``block_bytes`` limits how much text a task holds at once and does not affect the result.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the similarity must be above 0 and at most 1"
        )
    index = index or HammingIndex.for_similarity(similarity)
    tile_search = _TileSearch(index, shingle_words, Fraction(str(similarity)))
    signature_udf = make_text_udf(
        docs.sparkSession,
        partial(index.sign, shingle_words=shingle_words),
        _SIGNATURE_DDL,
    )
    *key_cols, assignment_col, is_first_col = make_unique_column_names(
        docs, *_DOCUMENT_KEY, "verdict", "first"
    )
    keyed_df = docs.withColumns(
        {key_cols[0]: doc_id_sort_key(), **text_digest(key_cols[1:])}
    )
    texts_df = keyed_df.select(*key_cols, "doc_id", text_or_empty()).toDF(
        *_DOCUMENT_KEY, "doc_id", "text"
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        weighted_df = texts_df.withColumn("weight", octet_length("text") + _NODE_BYTES)
        signatures_df = scratch.store(
            expand_struct(weighted_df, signature_udf("text")).drop("text")
        )
        nodes_df = scratch.store(_build_nodes(signatures_df))
        members_df = _get_bucket_members(
            index.keys(nodes_df.select("node", "signature")), scratch
        )
        candidate_nodes_df = nodes_df.join(
            members_df.select("node").distinct(), "node", "left_semi"
        )
        candidates_df = scratch.store(
            candidate_nodes_df.join(
                texts_df.drop("doc_id"), _DOCUMENT_KEY
            ).dropDuplicates(_DOCUMENT_KEY)
        )

        weights_df = candidates_df.select("node", "weight")
        edges_df = tile_search.links(
            _build_initial_tiles(members_df, weights_df, block_bytes, scratch),
            candidates_df,
        )
        roots_df = connected_components(edges_df, scratch)
        unresolved_df = _get_unresolved_nodes(members_df, weights_df, roots_df, scratch)
        if not unresolved_df.isEmpty():
            new_edges_df = tile_search.links(
                _build_remaining_tiles(unresolved_df, block_bytes, scratch),
                candidates_df,
            )
            roots_df = connected_components(new_edges_df.union(roots_df), scratch)
        assignments_df = scratch.store(
            _assign_components(signatures_df, nodes_df, roots_df, scratch).toDF(
                *key_cols, assignment_col
            ),
            keep=True,
        )
        joined_df = join_and_mark_first(
            keyed_df,
            signatures_df.select(*_DOCUMENT_KEY).toDF(*key_cols),
            assignments_df,
            is_first_col,
            scratch,
        )

    assignment = col(assignment_col)
    output_cols = {name: assignment[name] for name in ("n_shingles", "component_id")}
    is_kept = assignment.leads & col(is_first_col) | (assignment.n_shingles == 0)
    return joined_df.withColumns({**output_cols, "kept": is_kept}).drop(
        *key_cols, assignment_col, is_first_col
    )


def _build_nodes(signatures_df: DataFrame) -> DataFrame:
    """Return one row per distinct text that has shingles, with its first document and a unique node id."""
    min_aggs = (
        F.min(name).alias(name) for name in ("rank", "doc_id", "weight", "signature")
    )
    distinct_df = (
        signatures_df.filter("n_shingles > 0").groupBy(*DIGEST_COLUMNS).agg(*min_aggs)
    )
    return distinct_df.withColumn("node", monotonically_increasing_id())


def _get_bucket_members(keys_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the members of buckets with more than one node, with each bucket's ``size`` and ``first`` node."""
    buckets_df = keys_df.groupBy("key").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    return scratch.store(
        keys_df.join(scratch.store(buckets_df.filter("size > 1")), "key")
    )


def _count_blocks(weight: Column, block_bytes: int) -> Column:
    return least(
        ceil(coalesce(F.sum(weight), lit(0)) / block_bytes), count(weight)
    ).cast("int")


def _tile_key(group_col: str, row: Column, column: Column) -> Column:
    return struct(
        col(group_col).alias("home"), row.alias("row"), column.alias("column")
    ).alias("tile")


def _build_initial_tiles(
    members_df: DataFrame,
    weights_df: DataFrame,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build tiles that each pair the first node of one or more buckets with a block of their other nodes."""
    pairs_df = scratch.store(
        members_df.filter("node != first")
        .select("first", "node")
        .distinct()
        .join(weights_df, "node")
    )
    block_counts_df = scratch.store(
        pairs_df.groupBy("first").agg(
            _count_blocks(col("weight"), block_bytes).alias("blocks")
        )
    )
    partitioned_df = pairs_df.join(block_counts_df, "first").withColumn(
        "block", pmod(F.hash("node"), "blocks")
    )
    replicated_df = block_counts_df.select(
        "first",
        col("first").alias("node"),
        explode(sequence(lit(0), col("blocks") - 1)),
    )
    is_first = col("node") == col("first")
    return (
        partitioned_df.select("first", "node", "block")
        .union(replicated_df)
        .select(
            _tile_key("first", lit(0), col("block")),
            "node",
            "node",
            is_first,
            ~is_first,
        )
        .toDF("tile", "node", "root", "in_row", "in_column")
    )


def _get_unresolved_nodes(
    members_df: DataFrame,
    weights_df: DataFrame,
    roots_df: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the nodes of buckets that still span multiple components, keyed by ``home``.

    ``home`` is the root of the bucket's largest component. The many buckets of a near-duplicate cluster share
    this key, so the cluster's texts are shuffled roughly once.
    """
    component_sizes_df = scratch.store(
        roots_df.groupBy("root").agg(count("*").alias("followers"))
    )
    labelled_df = weights_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    labelled_df = labelled_df.join(component_sizes_df, "root", "left")
    pending_df = scratch.store(
        members_df.filter("size > 2 and node != first")
        .select("key", "node")
        .join(labelled_df, "node")
    )
    buckets_df = pending_df.groupBy("key").agg(
        F.max(struct("followers", "root")).root.alias("home"),
        (F.min("root") < F.max("root")).alias("mixed"),
    )
    mixed_buckets_df = scratch.store(buckets_df.filter("mixed"))
    return scratch.store(
        pending_df.join(mixed_buckets_df, "key")
        .select("home", "node", "root", "weight")
        .distinct()
    )


def _build_remaining_tiles(
    unresolved_df: DataFrame, block_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Build tiles that pair each block of nodes outside the ``home`` component with itself and every later block.

    Blocks inside the ``home`` component are numbered last, so they are never paired with each other.
    """
    is_outside = col("root") != col("home")
    block_counts = (
        _count_blocks(when(condition, col("weight")), block_bytes)
        for condition in (is_outside, ~is_outside)
    )
    block_counts_df = scratch.store(
        unresolved_df.groupBy("home").agg(*block_counts).toDF("home", "outer", "inner")
    )
    n_outer, n_inner, block, paired_block = map(
        col, ("outer", "inner", "block", "partner")
    )
    assigned_block = when(is_outside, pmod(F.hash("node"), n_outer)).otherwise(
        n_outer + pmod(F.hash("node"), n_inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tile = _tile_key("home", least(block, paired_block), greatest(block, paired_block))
    return (
        unresolved_df.join(block_counts_df, "home")
        .select(
            "*", assigned_block.alias("block"), explode(paired_blocks).alias("partner")
        )
        .select(
            tile,
            "node",
            "root",
            (block <= paired_block).alias("in_row"),
            (block >= paired_block).alias("in_column"),
        )
    )


def _assign_components(
    signatures_df: DataFrame,
    nodes_df: DataFrame,
    roots_df: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each distinct document's shingle count, component id and whether it is the canonical one (``leads``)."""
    labelled_df = nodes_df.join(roots_df, "node", "left").select(
        *_DOCUMENT_KEY, "doc_id", coalesce("root", "node").alias("root")
    )
    canonical_df = scratch.store(
        labelled_df.groupBy("root").agg(
            F.min(struct(*_DOCUMENT_KEY, "doc_id")).alias("leader")
        )
    )
    lookup_df = labelled_df.join(canonical_df, "root").select(*DIGEST_COLUMNS, "leader")
    current_doc = struct(*_DOCUMENT_KEY, "doc_id")
    canonical_doc = coalesce("leader", current_doc)
    assignment = struct(
        "n_shingles",
        canonical_doc.doc_id.alias("component_id"),
        (canonical_doc == current_doc).alias("leads"),
    )
    return (
        signatures_df.drop("signature")
        .dropDuplicates(_DOCUMENT_KEY)
        .join(lookup_df, DIGEST_COLUMNS, "left")
        .select(*_DOCUMENT_KEY, assignment)
    )


class _TileSearch:
    """Verifies candidate pairs between a tile's row and column blocks, skipping nodes already known to be connected."""

    def __init__(
        self, index: HammingIndex, shingle_words: int, similarity: Fraction
    ) -> None:
        self._index = index
        self._shingle_words = shingle_words
        self._similarity = similarity

    def links(self, tiles_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        joined_df = tiles_df.join(
            candidates_df.select("node", "signature", col("text").cast("binary")),
            "node",
        )
        sorted_df = joined_df.repartition("tile").sortWithinPartitions("tile", "node")
        return sorted_df.mapInArrow(self._search, "one long, other long")

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start : start + 100]
            for batch in batches
            for start in range(0, len(batch), 100)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        for _, tile_rows in groupby(rows, itemgetter("tile")):
            if edges := self._search_tile(list(tile_rows)):
                yield pa.record_batch(
                    list(np.array(edges, np.int64).T), ["one", "other"]
                )

    def _search_tile(self, nodes: list[dict]) -> list[tuple[int, int]]:
        """Merge matching components in a tile and return edges from each input root to its smallest connected root."""
        signatures = np.array([node["signature"] for node in nodes], np.int64)
        in_row, in_column = (
            np.array([node[side] for node in nodes]) for side in ("in_row", "in_column")
        )
        roots, labels = np.unique([node["root"] for node in nodes], return_inverse=True)
        get_shingles = cache(
            lambda idx: extract_shingles(nodes[idx]["text"], self._shingle_words)
        )
        for i in np.flatnonzero(in_row).tolist():
            in_column[i] = False
            candidates = np.flatnonzero(in_column & (labels != labels[i]))
            shares_key, distances = self._index.compare(
                signatures[i], signatures[candidates]
            )
            for j in candidates[shares_key][np.argsort(distances[shares_key])].tolist():
                min_label, max_label = sorted((labels[i], labels[j]))
                if min_label != max_label and self._are_similar(
                    get_shingles(i), get_shingles(j)
                ):
                    labels[labels == max_label] = min_label
        return list(
            {
                (node["root"], root)
                for node, root in zip(nodes, roots[labels].tolist())
                if node["root"] != root
            }
        )

    def _are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        n_shared = len(left & right)
        return (
            n_shared * self._similarity.denominator
            >= (len(left) + len(right) - n_shared) * self._similarity.numerator
        )
