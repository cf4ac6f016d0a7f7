"""Cached tokenization that encodes each distinct word once.

Tokenizers split text before merging, and never merge across a space that follows a non-whitespace character.
Texts are split at those spaces into chunks, most of which are single words that recur frequently.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dayfold.llm.tasks import from_utf8_buffers, to_utf8_buffers
from dayfold.storage import Storage

ID_TYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 << 20
MAX_CACHE_ENTRIES = 650_000
_MAX_CACHE_KEY_LENGTH = 48


def get_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{file_name}"


class BoundedCache(dict):
    """A size-limited memoization cache. When full it evicts the newer half, as the older half holds the frequent keys."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key: str | tuple) -> object:
        value = self._function(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            for _ in range(len(self) // 2):
                self.popitem()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class ChunkEncoder(ABC):
    """Encodes texts as integers, chunk by chunk, using a tokenizer file from the ``tokenizers`` library."""

    integer_type: str

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.coded = BoundedCache(self.code)

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChunkEncoder:
        tokenizer_json = Storage(spark).read_text(path)
        if tokenizer_json is None:
            raise FileNotFoundError(path)
        if len(tokenizer_json) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        encoder = cls(tokenizer_json)
        if not _splits_at_spaces(encoder.tokenizer):
            raise ValueError(f"{path} does not tokenize each word on its own")
        return encoder

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str) -> Broadcast:
        """Broadcast an encoder to the executors. Only the driver reads the file, and each worker keeps its own cache."""
        return spark.sparkContext.broadcast(cls.load(spark, path))

    @abstractmethod
    def code(self, chunk: str) -> bytes:
        """Encode a chunk as packed integers of type ``integer_type``."""

    def code_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts, returning a flat integer array and each text's offsets into it."""
        data, offsets = to_utf8_buffers(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        chunks = from_utf8_buffers(data, chunk_offsets).dictionary_encode()
        encoded_chunks = list(
            map(
                self.coded.__getitem__, chunks.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        packed, packed_offsets = to_utf8_buffers(
            pa.array(encoded_chunks, pa.large_binary()).take(chunks.indices)
        )
        values = packed.view(self.integer_type)
        return (
            values,
            packed_offsets[np.searchsorted(chunk_offsets, offsets)] // values.itemsize,
        )


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk boundaries: the text offsets, plus each space that is known not to follow whitespace.

    Non-ASCII whitespace is encoded in UTF-8 as two bytes starting with C2, or three starting with E1 to E3.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[3:-1] = (
        (data[3:] == 0x20)
        & (data[2:-1] > 0x20)
        & (data[1:-2] != 0xC2)
        & (data[:-3] - np.uint8(0xE1) > 2)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        " " in token.content or token.lstrip or token.rstrip or token.single_word
        for token in added_tokens
    ):
        return False
    chunks = ["One", " of", " the", " 12", " cats,", " isn't", " it?"]
    full_text_ids, *ids_per_chunk = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("".join(chunks), *chunks)
    )
    return full_text_ids == sum(ids_per_chunk, [])
