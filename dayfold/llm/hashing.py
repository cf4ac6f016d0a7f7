"""64-bit hashes that are deterministic across machines and runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dayfold.llm.tasks import lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def generate_seeds(count: int) -> np.ndarray:
    """Generate ``count`` odd pseudorandom integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of word hashes and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    unique_words = words.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    indices = words.indices.to_numpy()
    is_word = (pc.binary_length(unique_words).to_numpy() > 0)[indices]
    return (
        hashes[indices[is_word]],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and the updated segment offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    return (
        values[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence[:-1])[offsets],
    )
