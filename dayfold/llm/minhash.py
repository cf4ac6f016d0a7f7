"""b-bit MinHash signatures, and join keys guaranteed to match signatures within a given Hamming distance."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, posexplode, xxhash64

from dayfold.functions.search import literal_array
from dayfold.llm.hashing import (
    GOLDEN_GAMMA,
    mix64,
    generate_seeds,
    unique_per_segment,
    hash_words,
)
from dayfold.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)

SYMBOL_BITS = 8

_MAX_WIDTH = 7
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing for signatures of ``chunks`` times ``width`` symbols.

    Each symbol is one byte of a MinHash value, and each chunk is packed into one integer.

    By the pigeonhole principle, two signatures that differ in at most :attr:`radius` symbols have a chunk with at
    most ``errors`` mismatches. Each chunk produces one key for every way of masking out ``errors`` symbols, so the
    two signatures share a key. Most pairs slightly beyond the radius also share one.
    """

    chunks: int = 16
    width: int = 6
    errors: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.errors < self.width <= _MAX_WIDTH:
            raise ValueError(
                f"a chunk must have more symbols than errors, and at most {_MAX_WIDTH}"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float = 1e-7
    ) -> HammingIndex:
        """Return the most selective index with a false negative rate within ``max_miss_rate`` at this Jaccard similarity."""
        for chunks in (16, 32, 64, 128):
            for width in range(_MAX_WIDTH, 2, -1):
                if (index := cls(chunks, width)).miss_probability(
                    similarity
                ) <= max_miss_rate:
                    return index
        raise ValueError(f"a similarity of {similarity} is too low to index")

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        chunk_match_probability = sum(
            math.comb(self.width, errors)
            * (1 - similarity) ** errors
            * similarity ** (self.width - errors)
            for errors in range(self.errors + 1)
        )
        return (1 - chunk_match_probability) ** self.chunks

    def sign(self, texts: pa.Array, shingle_words: int) -> pa.Array:
        """Compute ``n_shingles`` and the MinHash ``signature`` of each text's shingle set."""
        shingles, offsets = _hash_shingles(texts, shingle_words)
        multipliers = generate_seeds(self.chunks * self.width)
        min_hashes = np.zeros((len(multipliers), len(texts)), np.uint64)
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        # Process texts in small batches so their shingles stay in the CPU cache across all hash functions.
        for batch in np.split(
            nonempty_indices,
            np.flatnonzero(np.diff(offsets[nonempty_indices] // _SHINGLE_BATCH_SIZE))
            + 1,
        ):
            if len(batch):
                batch_shingles, starts = (
                    shingles[offsets[batch[0]] : offsets[batch[-1] + 1]],
                    offsets[batch] - offsets[batch[0]],
                )
                min_hashes[:, batch] = [
                    np.minimum.reduceat(batch_shingles * multiplier, starts)
                    for multiplier in multipliers
                ]
        symbols = (
            (mix64(min_hashes.T) >> np.uint64(64 - SYMBOL_BITS))
            .astype(np.int64)
            .reshape(-1, self.width)
        )
        chunks = (symbols << (SYMBOL_BITS * np.arange(self.width))).sum(axis=1)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            signature=to_list_array(chunks, np.arange(len(offsets)) * self.chunks),
        )

    def keys(self, signatures_df: DataFrame) -> DataFrame:
        """Explode each ``signature`` into one join ``key`` per chunk and combination of masked symbols."""
        symbol_mask = (1 << SYMBOL_BITS) - 1
        unmasked_positions = combinations(range(self.width), self.width - self.errors)
        masks = literal_array(
            [
                sum(symbol_mask << SYMBOL_BITS * pos for pos in positions)
                for positions in unmasked_positions
            ],
            "bigint",
        )
        chunks_df = signatures_df.select(
            "*",
            posexplode("signature").alias("place", "chunk"),
            explode(masks).alias("mask"),
        )
        key = xxhash64("place", "mask", col("chunk").bitwiseAND(col("mask")))
        return chunks_df.withColumn("key", key).drop(
            "signature", "place", "chunk", "mask"
        )

    def compare(
        self, signature: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each candidate shares a key with ``signature``, and its Hamming distance from it."""
        is_mismatch = (candidates ^ signature).view(np.uint8) != 0
        chunk_errors = np.bitwise_count(is_mismatch.view(np.uint64))
        return chunk_errors.min(axis=1) <= self.errors, chunk_errors.sum(axis=1)


def extract_shingles(text: bytes, shingle_words: int) -> set[bytes]:
    """Return the distinct ASCII-lowercased word n-grams. A text with fewer than ``shingle_words`` words is one shingle."""
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's shingles (see :func:`extract_shingles`) and the per-text offsets."""
    word_hashes, offsets = hash_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(shingle_words - lengths, 0), 0)
    word_hashes = np.append(
        np.insert(word_hashes, np.repeat(offsets[1:], padding), 0),
        np.zeros(shingle_words, np.uint64),
    )
    rolling_hashes = np.zeros(len(word_hashes) - shingle_words, np.uint64)
    for shift in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + word_hashes[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(lengths + padding - shingle_words + 1, 0)
    return unique_per_segment(
        mix64(
            rolling_hashes[
                concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
            ]
        ),
        lengths_to_offsets(counts),
    )
