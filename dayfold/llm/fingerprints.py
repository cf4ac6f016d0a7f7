"""I-Match fingerprints: hashes of a text's distinct terms, excluding very common and very rare terms."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from dayfold.llm.hashing import mix64, generate_seeds, unique_per_segment, hash_words
from dayfold.llm.tables import (
    DIGEST_COLUMNS,
    ScratchSpace,
    text_digest,
    make_unique_column_names,
)
from dayfold.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    make_text_udf,
    ship_package,
    from_utf8_buffers,
    iter_text_slices,
    to_utf8_buffers,
)
from dayfold.operators.skew import lookup_join

# The fraction of the lexicon used by each signature: all of it, then random subsets, each 20% smaller than the last.
SUBSET_FRACTIONS = tuple(0.8**step for step in range(24))
MIN_TERMS = 5
MIN_FRACTION = 0.1
NO_TERMS = 0

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


class Lexicon:
    """The terms of a corpus whose IDF, ``ln(document count / document frequency)``, is within a given range.

    Terms are lowercased words delimited by whitespace and ASCII punctuation. Frequencies are computed over all rows,
    including duplicates, and terms found in only one document are excluded. A lexicon of up to ``max_broadcast_terms``
    (8 bytes each) is broadcast so that computing signatures needs no shuffle. A larger one is joined, with the same result.
    """

    def __init__(
        self,
        docs: DataFrame,
        idf_range: tuple[float, float] = (1.5, 10.0),
        max_broadcast_terms: int = 4_000_000,
    ) -> None:
        spark = docs.sparkSession
        ship_package(spark)
        num_docs = docs.count()
        in_idf_range = col("documents").between(
            max(2.0, num_docs * math.exp(-idf_range[1])),
            num_docs * math.exp(-idf_range[0]),
        )
        partial_counts = docs.select("text").mapInArrow(
            _count_terms, "term long, documents long"
        )
        with ScratchSpace(spark) as scratch:
            doc_frequencies = partial_counts.groupBy("term").agg(
                F.sum("documents").alias("documents")
            )
            self.terms = scratch.store(
                doc_frequencies.filter(in_idf_range).select("term"), keep=True
            )
        self._sorted = None
        if self.terms.count() <= max_broadcast_terms:
            self._sorted = spark.sparkContext.broadcast(
                np.sort(self.terms.toArrow()["term"].to_numpy())
            )

    def sign(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "signatures"
    ) -> DataFrame:
        """Add the I-Match signatures of a text column, one for each of :data:`SUBSET_FRACTIONS`.

        A signature hashes the text's sorted distinct terms that are in one subset of the lexicon, and is
        :data:`NO_TERMS` if there are none. It changes only if an edit affects one of those terms. The first few
        therefore serve as join keys for near-duplicates, while the later ones, which cover few terms, let
        :func:`signature_similarity` measure degrees of similarity. To avoid false matches, all of a text's terms
        are used if fewer than :data:`MIN_TERMS` or :data:`MIN_FRACTION` of them are in the lexicon. Null and empty
        texts and texts without words share one fingerprint.
        """
        if self._sorted is None:
            return self._sign_by_join(docs, text_col, output_col)
        lexicon = self._sorted

        def compute_batch_signatures(texts: pa.Array) -> pa.Array:
            terms, offsets = _hash_terms(texts)
            return _compute_signatures(
                terms, offsets, _isin_sorted(terms, lexicon.value)
            )

        return docs.withColumn(
            output_col,
            make_text_udf(docs.sparkSession, compute_batch_signatures, "array<long>")(
                text_col
            ),
        )

    def _sign_by_join(
        self, docs: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        def compute_batch_signatures(term_lists: pa.Array) -> pa.Array:
            terms, in_lexicon = (
                field.to_numpy(zero_copy_only=False)
                for field in term_lists.flatten().flatten()
            )
            return _compute_signatures(
                terms,
                lengths_to_offsets(term_lists.value_lengths().to_numpy()),
                in_lexicon,
            )

        *digest_cols, signatures_col = make_unique_column_names(
            docs, *DIGEST_COLUMNS, "signed"
        )
        terms_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: to_list_array(*_hash_terms(texts)),
            "array<long>",
        )
        keyed_df = docs.withColumns(text_digest(digest_cols, text_col))
        with ScratchSpace(docs.sparkSession) as scratch:
            terms_df = scratch.store(
                keyed_df.select(
                    *digest_cols, explode(terms_udf(text_col)).alias("term")
                ).distinct()
            )
            flagged_df = lookup_join(
                terms_df, self.terms.withColumn("known", lit(True)), ["term"], "left"
            )
            sorted_terms = sort_array(
                collect_list(struct("term", col("known").isNotNull()))
            )
            signatures_df = flagged_df.groupBy(*digest_cols).agg(
                arrow_udf(compute_batch_signatures, "array<long>")(sorted_terms).alias(
                    signatures_col
                )
            )
            signatures_df = scratch.store(signatures_df, keep=True)
        empty_signatures = array_repeat(
            lit(NO_TERMS).cast("long"), len(SUBSET_FRACTIONS)
        )
        joined_df = lookup_join(keyed_df, signatures_df, digest_cols, "left")
        return joined_df.withColumn(
            output_col, coalesce(signatures_col, empty_signatures)
        ).drop(*digest_cols, signatures_col)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add ``signatures`` and ``fingerprint``, using a lexicon built from ``docs``. See :meth:`Lexicon.sign`."""
    return (
        Lexicon(docs)
        .sign(docs)
        .withColumn("fingerprint", signatures_to_hex("signatures"))
    )


def signatures_to_hex(signatures: Column | str) -> Column:
    """Concatenate the signatures into a string of 16 hexadecimal digits per signature."""
    return lower(
        array_join(
            transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")), ""
        )
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures over the subsets where either text has a term, or 1 if there are none."""
    matches = zip_with(
        left, right, lambda x, y: when((x != NO_TERMS) | (y != NO_TERMS), x == y)
    )
    num_matches = size(F.filter(matches, lambda is_match: is_match))
    num_compared = size(array_compact(matches))
    return coalesce(try_divide(num_matches, num_compared), lit(1.0))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct terms, and each text's offsets into them."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    hashes, offsets = hash_words(
        from_utf8_buffers(_PUNCTUATION_TO_SPACE[data], offsets)
    )
    return unique_per_segment(hashes.view(np.int64), offsets)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            yield pa.record_batch(
                list(np.unique(_hash_terms(texts)[0], return_counts=True)),
                ["term", "documents"],
            )


def _isin_sorted(terms: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    unique_terms, inverse = np.unique(terms, return_inverse=True)
    return (
        np.searchsorted(sorted_values, unique_terms, "right")
        > np.searchsorted(sorted_values, unique_terms)
    )[inverse]


def _compute_signatures(
    terms: np.ndarray, offsets: np.ndarray, in_lexicon: np.ndarray
) -> pa.Array:
    has_too_few_terms = np.diff(lengths_to_offsets(in_lexicon)[offsets]) < np.maximum(
        MIN_TERMS, MIN_FRACTION * np.diff(offsets)
    )
    term_mask = in_lexicon | np.repeat(has_too_few_terms, np.diff(offsets))
    terms = terms[term_mask]
    offsets = lengths_to_offsets(term_mask)[offsets]

    signatures = np.empty((len(offsets) - 1, len(SUBSET_FRACTIONS)), np.uint64)
    for column, (seed, fraction) in enumerate(
        zip(generate_seeds(len(SUBSET_FRACTIONS)), SUBSET_FRACTIONS)
    ):
        subset_indices = np.flatnonzero(
            mix64(terms.view(np.uint64) ^ seed) <= np.uint64(int(fraction * 2**64) - 1)
        )
        subset, subset_offsets = (
            terms[subset_indices].astype("<i8").data,
            np.searchsorted(subset_indices, offsets).tolist(),
        )
        signatures[:, column] = [
            xxhash.xxh3_64_intdigest(subset[start:end]) if start < end else NO_TERMS
            for start, end in zip(subset_offsets, subset_offsets[1:])
        ]
    return to_list_array(
        signatures.view(np.int64).ravel(),
        np.arange(len(offsets)) * len(SUBSET_FRACTIONS),
    )
