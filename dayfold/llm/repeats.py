"""Exact byte-level substring deduplication using longest previous factor (LPF) arrays.

A *window* is a substring of the minimum length that counts as a duplicate. It is *retained* if it need not be
removed. A suffix array over the whole corpus would not fit in one task, so windows are partitioned by their first
anchor, which identical windows have in common, and a separate suffix array is built for each batch of keys:

1. Count the anchors. Windows containing a unique anchor are retained, which resolves most of a corpus.
2. Shuffle the other windows as *excerpts*: the bytes of consecutive windows with the same anchor. Excerpts are
   deduplicated to their first occurrence, so a passage costs the same however many documents contain it.
3. Split hot keys by rekeying their windows on progressively longer substrings.
4. Retain each window whose longest previous factor is shorter than the window.

Only retained windows are joined back, so results never fan out to the members of a large duplicate group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    floor,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from dayfold.llm.repeated_rows import join_and_mark_first
from dayfold.llm.suffixes import (
    AnchorSelector,
    find_gaps,
    longest_previous_factors,
    build_suffix_array,
)
from dayfold.llm.tables import (
    DIGEST_COLUMNS,
    ScratchSpace,
    doc_id_sort_key,
    text_digest,
    make_unique_column_names,
    text_or_empty,
)
from dayfold.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    make_text_udf,
    concat_ranges,
    to_struct_array,
    iter_text_slices,
    to_utf8_buffers,
)

_DOCUMENT_KEY = ["rank", *DIGEST_COLUMNS]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_POSITION_FIELDS = {**dict.fromkeys(_DOCUMENT_KEY, pa.int64()), "start": pa.int32()}
_EXCERPT_SCHEMA = pa.schema(
    {
        **_POSITION_FIELDS,
        "key": pa.int64(),
        "anchor": pa.int32(),
        "bytes": pa.binary(),
        "copies": pa.int64(),
    }
)
_POSITION_DDL = "rank long, digest_high long, digest_low long, start int"
_SPANS_DDL = "array<struct<start: int, end: int>>"
_FAN_OUT = 6
_SUFFIXES_PER_ARRAY = 20_000


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    max_group_windows: int = 100_000,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs at an earlier position.

    Positions are ordered by ``doc_id`` and then offset, so duplicates within a text count, even if they overlap.
    If ``keep_first`` is false, the first occurrence is removed too. Substrings never span documents and are matched
    against the original input. Adds ``removed``, the maximal removed spans as ``start`` and ``end`` byte offsets;
    ``kept_bytes``, the remaining bytes; and ``kept_text``, the remaining text without partially removed characters.

    Null and empty texts are unchanged. Texts that share an id are ordered by digest, and one row in each set of
    duplicate rows counts as the first. ``max_group_windows`` bounds task memory, at ``min_bytes`` per window,
    and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError(f"a repeat must be at least one byte long, not {min_bytes}")
    anchors = AnchorSelector(min_bytes)
    *key_cols, spans_col, is_first_col = make_unique_column_names(
        docs, *_DOCUMENT_KEY, "spans", "first"
    )
    keyed = docs.withColumns(
        {key_cols[0]: doc_id_sort_key(), **text_digest(key_cols[1:])}
    )
    meets_min_length = octet_length(text_or_empty()) >= min_bytes
    texts = (
        keyed.filter(meets_min_length)
        .select(*key_cols, "text")
        .toDF(*_DOCUMENT_KEY, "text")
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        lengths = scratch.store(
            keyed.select(*key_cols, octet_length("text")).toDF(*_DOCUMENT_KEY, "length")
        )
        distinct_texts = scratch.store(
            _summarize_distinct_texts(
                texts, lengths.filter(col("length") >= min_bytes), anchors
            )
        )
        retained = _find_retained_ranges(
            _build_keyed_excerpts(
                texts, distinct_texts, anchors, max_group_windows, scratch
            ),
            anchors,
            keep_first,
        )
        removed = _compute_removed_spans(
            distinct_texts if keep_first else distinct_texts.filter("copies = 1"),
            retained,
            anchors,
        )
        removed = scratch.store(removed.toDF(*key_cols, spans_col), keep=True)
        marked = join_and_mark_first(
            keyed,
            lengths.select(*_DOCUMENT_KEY).toDF(*key_cols),
            removed,
            is_first_col,
            scratch,
        )

    computed_spans = (
        when(col(is_first_col), col(spans_col)) if keep_first else col(spans_col)
    )
    full_text_span = array(
        struct(lit(0).alias("start"), octet_length("text").alias("end"))
    )
    fallback_spans = when(meets_min_length, full_text_span).otherwise(array())
    marked = marked.withColumn(
        "removed", coalesce(computed_spans, fallback_spans)
    ).drop(*key_cols, spans_col, is_first_col)
    return marked.withColumns(
        {
            "kept_bytes": _strip_removed_spans("binary"),
            "kept_text": _strip_removed_spans("string"),
        }
    )


def _summarize_distinct_texts(
    texts: DataFrame, lengths: DataFrame, anchors: AnchorSelector
) -> DataFrame:
    """Return the first document, length, occurrence count and unique anchor offsets of each distinct text."""

    def find_anchors(text_slice: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(text_slice)
        starts = anchors.starts(data)
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + anchors.length <= offsets[doc_indices + 1]
        starts = starts[in_bounds]
        doc_indices = doc_indices[in_bounds]
        keys = anchors.hashes(data, starts)
        # Deduplicate anchors within each text: a text that repeats one word has the same anchor at every word.
        _, first_indices, counts = np.unique(
            keys + doc_indices, return_index=True, return_counts=True
        )
        order = np.argsort(first_indices)
        first_indices = first_indices[order]
        starts = (starts - offsets[doc_indices]).astype(np.int32)
        anchor_structs = to_struct_array(
            key=keys[first_indices],
            start=starts[first_indices],
            once=counts[order] == 1,
        )
        return to_list_array(
            anchor_structs,
            np.searchsorted(doc_indices[first_indices], np.arange(len(offsets))),
        )

    anchors_udf = make_text_udf(
        texts.sparkSession,
        find_anchors,
        "array<struct<key: long, start: int, once: boolean>>",
    )
    is_unique = reduce(
        Column.__and__,
        (F.min(name) == F.max(name) for name in DIGEST_COLUMNS),
        every("once"),
    )
    by_key = texts.select(*DIGEST_COLUMNS, inline_outer(anchors_udf("text"))).groupBy(
        "key"
    )
    unique_anchors = by_key.agg(
        *(F.min(name).alias(name) for name in (*DIGEST_COLUMNS, "start")),
        is_unique.alias("alone"),
    ).filter("alone")
    return (
        lengths.unionByName(
            unique_anchors.select(*DIGEST_COLUMNS, "start"), allowMissingColumns=True
        )
        .groupBy(*DIGEST_COLUMNS)
        .agg(
            F.min("rank").alias("rank"),
            F.min("length").alias("length"),
            count("rank").alias("copies"),
            sort_array(collect_list("start")).alias("singles"),
        )
    )


def _build_keyed_excerpts(
    texts: DataFrame,
    distinct_texts: DataFrame,
    anchors: AnchorSelector,
    max_windows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return distinct excerpts, keyed so that identical windows share a key and no key exceeds ``max_windows``."""
    with_unique_anchors = texts.join(
        distinct_texts.select(*_DOCUMENT_KEY, "singles"), _DOCUMENT_KEY
    )
    schema = f"{_POSITION_DDL}, key long, anchor int, bytes binary, copies long"
    excerpts = with_unique_anchors.mapInArrow(
        partial(_extract_excerpts, anchors=anchors), schema
    )
    completed_dfs, stride = [], anchors.reach
    while True:
        grouped = excerpts.groupBy("key", "anchor", "bytes")
        grouped = grouped.agg(
            F.min(struct(*_POSITION_KEY)).alias("place"),
            F.sum("copies").alias("copies"),
        )
        window_count = (length("bytes") - anchors.window + 1).alias("windows")
        deduplicated = scratch.store(
            grouped.select("place.*", "key", "anchor", "bytes", "copies", window_count)
        )
        key_sizes = deduplicated.groupBy("key").agg(F.sum("windows").alias("windows"))
        hot_keys = scratch.store(
            key_sizes.filter(col("windows") > max_windows).select("key")
        )
        if stride == 1 or hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, deduplicated)
        completed_dfs.append(deduplicated.join(hot_keys, "key", "left_anti"))
        stride = math.ceil(stride / _FAN_OUT)
        excerpts = _split_excerpts(
            deduplicated.join(hot_keys, "key", "left_semi"), stride, anchors.window
        )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], anchors: AnchorSelector
) -> Iterator[pa.RecordBatch]:
    """Yield excerpts for windows with no unique anchor. ``anchor`` is the anchor's offset within the excerpt."""
    for batch in batches:
        for start_row, text_slice in iter_text_slices(batch["text"]):
            rows = batch.slice(start_row, len(text_slice))
            data, offsets = to_utf8_buffers(text_slice)
            unique_anchor_starts = rows["singles"].flatten().to_numpy() + np.repeat(
                offsets[:-1], rows["singles"].value_lengths()
            )
            window_start_limits = offsets[1:] - anchors.window + 1
            starts, ends = find_gaps(
                np.concatenate(
                    (unique_anchor_starts + 1 - anchors.reach, window_start_limits)
                ),
                np.concatenate((unique_anchor_starts + 1, offsets[1:])),
                len(data),
            )

            # Assign each window to the first anchor at or after its start.
            anchor_starts = anchors.starts(data)
            first_anchors = np.searchsorted(anchor_starts, starts)
            last_anchors = np.searchsorted(anchor_starts, ends - 1)
            counts = last_anchors - first_anchors + 1
            anchor_indices = concat_ranges(first_anchors, counts)
            starts = np.maximum(
                np.repeat(starts, counts),
                np.concatenate(([0], anchor_starts + 1))[anchor_indices],
            )
            ends = (
                np.minimum(np.repeat(ends, counts), anchor_starts[anchor_indices] + 1)
                + anchors.window
                - 1
            )
            doc_indices = np.searchsorted(offsets, starts, "right") - 1

            seen: dict[tuple[int, bytes], list[int]] = {}
            for index, (doc_index, start, end) in enumerate(
                zip(doc_indices.data, starts.data, ends.data)
            ):
                seen.setdefault((doc_index, data[start:end].tobytes()), [index, 0])[
                    1
                ] += 1
            if seen:
                first_indices, copies = np.array(list(seen.values())).T
                doc_indices = doc_indices[first_indices]
                starts = starts[first_indices]
                anchor_starts = anchor_starts[anchor_indices[first_indices]]
                columns = [
                    *rows.select(_DOCUMENT_KEY).take(doc_indices).columns,
                    starts - offsets[doc_indices],
                ]
                columns += [
                    anchors.hashes(data, anchor_starts),
                    anchor_starts - starts,
                    [content for _, content in seen],
                    copies,
                ]
                yield pa.record_batch(columns, _EXCERPT_SCHEMA)


def _split_excerpts(excerpts: DataFrame, stride: int, window_size: int) -> DataFrame:
    """Split excerpts by bucketing their windows on distance from the anchor, in steps of ``stride``.

    The new key hashes the bytes where a bucket's windows overlap, which for a stride of 1 is the whole window.
    """
    last_window = col("windows") - 1
    steps = sequence(
        floor((col("anchor") - last_window) / stride), floor(col("anchor") / stride)
    )
    overlap_start = (col("anchor") - col("step") * stride).cast("int")
    first_start = greatest(overlap_start - stride + 1, lit(0))
    last_start = least(overlap_start, last_window)
    return excerpts.withColumn("step", explode(steps)).select(
        *_DOCUMENT_KEY,
        (col("start") + first_start).alias("start"),
        xxhash64(substring("bytes", overlap_start + 1, window_size - stride + 1)).alias(
            "key"
        ),
        (overlap_start - first_start).alias("anchor"),
        substring(
            "bytes", first_start + 1, last_start - first_start + window_size
        ).alias("bytes"),
        "copies",
    )


def _find_retained_ranges(
    excerpts: DataFrame, anchors: AnchorSelector, keep_first: bool
) -> DataFrame:
    """Return the ``[start, end)`` ranges in each document where the excerpts' retained windows start."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches):
            yield _find_retained_in_batch(batch, anchors.window, keep_first)

    return (
        excerpts.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(process_partition, f"{_POSITION_DDL}, end int")
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted excerpts into batches sized for one suffix array, never splitting a key across batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending["key"].to_numpy()
        window_offsets = lengths_to_offsets(pending["windows"].to_numpy())
        start = 0
        for end in (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist():
            if window_offsets[end] - window_offsets[start] >= _SUFFIXES_PER_ARRAY:
                yield pending[start:end]
                start = end
        pending = pending[start:]
    if pending:
        yield pending


def _find_retained_in_batch(
    excerpts: pa.RecordBatch, window_size: int, keep_first: bool
) -> pa.RecordBatch:
    # A document's excerpts have no window in common, so sorting by position indexes the windows in corpus order.
    excerpts = excerpts.sort_by([(name, "ascending") for name in _POSITION_KEY])
    data, offsets = to_utf8_buffers(excerpts["bytes"])
    window_counts = excerpts["windows"].to_numpy()
    starts = concat_ranges(offsets[:-1], window_counts)
    suffix_array, lcp = build_suffix_array(data, starts, window_size)

    is_retained = np.empty(len(suffix_array), bool)
    is_retained[suffix_array] = (
        longest_previous_factors(suffix_array, lcp) < window_size
    )
    if not keep_first:
        is_retained[suffix_array] &= (
            longest_previous_factors(-suffix_array, lcp) < window_size
        )
        is_retained &= np.repeat(excerpts["copies"].to_numpy() == 1, window_counts)

    excerpt_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    continues_run = (
        is_retained[1:]
        & is_retained[:-1]
        & (excerpt_indices[1:] == excerpt_indices[:-1])
    )
    is_run_start = is_retained & ~np.append(False, continues_run)
    is_run_end = is_retained & ~np.append(continues_run, False)
    shift = (excerpts["start"].to_numpy() - offsets[:-1])[excerpt_indices[is_run_start]]
    doc_keys = excerpts.select(_DOCUMENT_KEY).take(excerpt_indices[is_run_start])
    columns = [
        *doc_keys.columns,
        starts[is_run_start] + shift,
        starts[is_run_end] + shift + 1,
    ]
    return pa.record_batch(columns, pa.schema({**_POSITION_FIELDS, "end": pa.int32()}))


def _compute_removed_spans(
    distinct_texts: DataFrame, retained: DataFrame, anchors: AnchorSelector
) -> DataFrame:
    """Return the byte spans covered by non-retained windows in each distinct text."""

    def compute_spans(
        lengths: pa.Array,
        unique_anchors: pa.Array,
        retained_starts: pa.Array,
        retained_ends: pa.Array,
    ) -> pa.Array:
        # Concatenate the documents with a one-byte gap so that spans never merge across document boundaries.
        offsets = lengths_to_offsets(lengths.to_numpy() + 1)
        anchor_starts, starts, ends = (
            column.flatten().to_numpy()
            + np.repeat(offsets[:-1], column.value_lengths().fill_null(0))
            for column in (unique_anchors, retained_starts, retained_ends)
        )
        starts = np.concatenate(
            (starts, anchor_starts + 1 - anchors.reach, offsets[1:] - anchors.window)
        )
        starts, ends = find_gaps(
            starts, np.concatenate((ends, anchor_starts + 1, offsets[1:])), offsets[-1]
        )
        ends += anchors.window - 1
        merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, merge_indices + 1)
        ends = np.delete(ends, merge_indices)
        shift = offsets[np.searchsorted(offsets, starts, "right") - 1]
        spans = to_struct_array(
            start=(starts - shift).astype(np.int32), end=(ends - shift).astype(np.int32)
        )
        return to_list_array(spans, np.searchsorted(starts, offsets))

    retained_by_text = retained.groupBy(*DIGEST_COLUMNS).agg(
        collect_list(struct("start", "end")).alias("fresh")
    )
    spans = arrow_udf(compute_spans, _SPANS_DDL)(
        "length", "singles", "fresh.start", "fresh.end"
    )
    return distinct_texts.join(retained_by_text, DIGEST_COLUMNS, "left").select(
        *_DOCUMENT_KEY, spans
    )


def _strip_removed_spans(return_type: str) -> Column:
    """Return the text without its removed spans, as ``binary`` or ``string``. Unmodified texts stay in the JVM."""

    def strip_spans(text: bytes, spans: list[dict]) -> bytes | str:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), None]
        segments = [text[start:end] for start, end in zip(starts, ends)]
        return (
            b"".join(segments)
            if return_type == "binary"
            else "".join(segment.decode(errors="ignore") for segment in segments)
        )

    def strip_batch(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array(
            [
                strip_spans(text.as_py() or b"", spans.as_py())
                for text, spans in zip(texts, removed)
            ],
            return_type,
        )

    has_removals = size("removed") > 0
    stripped = arrow_udf(strip_batch, return_type)(
        when(has_removals, col("text").cast("binary")), "removed"
    )
    return when(has_removals, stripped).otherwise(col("text").cast(return_type))
