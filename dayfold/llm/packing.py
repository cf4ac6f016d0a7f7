"""Pack tokenized documents into as few training sequences as possible, without splitting documents that fit."""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)

from dayfold.llm.bins import best_fit_decreasing, lower_bound
from dayfold.llm.chunks import ID_TYPE
from dayfold.llm.tables import ScratchSpace, make_unique_column_names
from dayfold.llm.tasks import lengths_to_offsets, make_text_udf, ship_package
from dayfold.llm.word_encoder import WordEncoder

_log = logging.getLogger(__name__)
_PLACEMENT_DDL = "item long, length long, sequence_id long, offset long, sequence_length long, gap long"


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns only ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit integers). A null or empty text produces one piece containing just the EOS token.
    Duplicate rows and rows with a null id each produce their own pieces.
    """
    encoder = WordEncoder.broadcast(docs.sparkSession, tokenizer)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.code_texts(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_token_id).astype(ID_TYPE)
        documents = np.split(ids_with_eos, offsets[1:-1] + np.arange(1, len(texts)))
        pieces = [
            [
                tokens[i : i + capacity].tobytes()
                for i in range(0, len(tokens), capacity)
            ]
            for tokens in documents
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces = posexplode_outer(
        make_text_udf(docs.sparkSession, tokenize_batch, "array<binary>")("text")
    ).alias("piece", "ids")
    start = col("piece").cast("long") * capacity
    length = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    return docs.select("doc_id", pieces).select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 2048,
    pieces_per_partition: int = 100_000,
    max_repack_rounds: int = 4,
) -> DataFrame:
    """Assign each row's ``length`` tokens to a sequence, adding ``sequence_id``, ``offset`` and ``gap``.

    Rows are hashed into partitions of about ``pieces_per_partition``, and each partition is packed with best-fit
    decreasing. ``gap`` is the partition's sequence count minus a lower bound, so 0 proves its packing is optimal.
    Underfilled sequences from partitions with a gap are reshuffled and repacked. The new packing is accepted only
    if it uses fewer sequences, and reshuffled rows take the ``gap`` of their new partition. Repacking stops when
    no gap remains, when a round saves no sequences, or after ``max_repack_rounds`` rounds.

    Every row is assigned, including duplicates. A null length is treated as 0, and a length outside 0 to ``capacity``
    is an error. The placement of equal-length pieces depends on how the input is split into files.
    """
    ship_package(pieces_df.sparkSession)
    pieces_df = pieces_df.drop("sequence_id", "offset", "gap")
    (item_col,) = make_unique_column_names(pieces_df, "item")

    def repack(items_df: DataFrame, n_items: int, seed: int) -> DataFrame:
        partition_id = pmod(
            xxhash64("sequence_id", lit(seed)),
            lit(max(1, math.ceil(n_items / pieces_per_partition))),
        )
        groups = items_df.select(
            "item", "length", "sequence_id", partition_id.alias("part")
        ).groupBy("part")
        return groups.applyInArrow(
            lambda table: _repack_partition(table, capacity), _PLACEMENT_DDL
        )

    with ScratchSpace(pieces_df.sparkSession) as scratch:
        indexed_df = scratch.store(
            pieces_df.withColumn(item_col, monotonically_increasing_id()), keep=True
        )
        items_df = indexed_df.select(
            col(item_col).alias("item"),
            coalesce("length", lit(0)).cast("long").alias("length"),
        )
        pending_df, n_pending_items = (
            items_df.withColumn("sequence_id", col("item")),
            indexed_df.count(),
        )
        n_input_sequences, completed_dfs = math.inf, []
        for round_idx in range(max_repack_rounds + 1):
            packed_df = scratch.store(repack(pending_df, n_pending_items, round_idx))
            is_first = col("item") == col("sequence_id")
            count_aggs = (
                count_if(condition)
                for condition in (
                    is_first,
                    is_first & _needs_repacking(capacity),
                    _needs_repacking(capacity),
                )
            )
            n_sequences, n_pending_sequences, n_pending_items = packed_df.agg(
                *count_aggs
            ).first()
            _log.info(
                "exchange %d: %d sequences, of which %d may be improved",
                round_idx,
                n_sequences,
                n_pending_sequences,
            )
            if (
                not n_pending_items
                or n_sequences == n_input_sequences
                or round_idx == max_repack_rounds
            ):
                break
            completed_dfs.append(packed_df.filter(~_needs_repacking(capacity)))
            pending_df, n_input_sequences = (
                packed_df.filter(_needs_repacking(capacity)),
                n_pending_sequences,
            )

        for completed_df in completed_dfs:
            packed_df = packed_df.unionByName(completed_df)
        placements_df = scratch.store(
            packed_df.select(
                col("item").alias(item_col), "sequence_id", "offset", "gap"
            ),
            keep=True,
        )
    return indexed_df.join(placements_df, item_col).drop(item_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    offsets = col("pieces.offset").alias("offsets")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", ids.alias("ids"), doc_ids, offsets)
    )


def _needs_repacking(capacity: int) -> Column:
    return (col("gap") > 0) & (col("sequence_length") < capacity)


def _repack_partition(table: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition if that reduces its sequence count. Each sequence takes the id of its first item."""
    table = table.sort_by("item")
    item_ids, lengths, sequence_ids = (
        table[name].to_numpy() for name in ("item", "length", "sequence_id")
    )
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"the length of a piece must be between 0 and {capacity}")

    bins = min(
        np.unique(sequence_ids, return_inverse=True)[1],
        best_fit_decreasing(lengths, capacity),
        key=np.max,
    )
    order = np.argsort(bins, kind="stable")
    item_ids = item_ids[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_offsets = lengths_to_offsets(np.bincount(bins))
    token_offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "sequence_id": item_ids[bin_offsets[bins]],
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[bins]],
            "sequence_length": np.diff(token_offsets[bin_offsets])[bins],
            "gap": np.full(
                len(item_ids),
                len(bin_offsets) - 1 - max(1, lower_bound(lengths, capacity)),
            ),
        }
    )
