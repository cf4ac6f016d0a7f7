"""Helpers for running NumPy and Arrow code on a task's texts in size-bounded slices."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from dayfold.storage import Storage, get_shared_dir

SLICE_BYTES = 2 << 20

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package through the shared directory so executors can import it without installing it."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent.parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    storage = Storage(spark)
    path = (
        storage.qualified(
            storage.new_path(get_shared_dir(spark), f"{package_dir.name}_")
        )
        + ".zip"
    )
    storage.write_whole(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which receives null-free slices of texts and returns one value per text."""
    ship_package(spark)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, text_slice in iter_text_slices(texts):
                yield func(text_slice)

    return arrow_udf(map_slices, return_type)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, slice)`` pairs of about :data:`SLICE_BYTES`, never splitting a text. Nulls become ``""``."""
    _, offsets = to_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield start, texts[start:end].fill_null("")
        start = end


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its start offsets plus a final end offset."""
    _, offsets_buffer, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    is_large_type = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large_type else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    return (
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of :func:`to_utf8_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets plus a final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
