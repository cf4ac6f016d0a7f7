"""Byte-level BPE encoding and decoding. The encoder uses a priority queue over a linked list of symbols."""

from __future__ import annotations

import json
import re
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    concat,
    conv,
    length,
    lit,
    substring,
    transform,
)

from dayfold.llm.chunks import ID_TYPE, ChunkEncoder
from dayfold.llm.tables import expand_struct
from dayfold.llm.tasks import make_text_udf, to_struct_array, to_utf8_buffers

# The pre-tokenization pattern that byte-level tokenizers apply before merging.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Outside this range, which characters count as letters depends on the Unicode version.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f]")

# Vocabulary files represent printable bytes as themselves, and all other bytes as characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)).difference(_PRINTABLE_BYTES)), 0x100)
)
_BYTE_TO_CHAR = {byte: character for character, byte in _CHAR_TO_BYTE.items()}
_REMOVED_TOKEN = -1


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` and ``ids``, matching the ``tokenizers`` library's output for this byte-level BPE file.

    IDs are packed as little-endian 32-bit integers, as in token files; see :func:`unpack_ids`. No tokens are added
    or truncated, and special token strings in the text are encoded as those tokens. Null or empty text has no IDs.
    A word of ``n`` bytes takes ``O(n log n)`` time, however long it is. No shuffle is required.
    """
    encoder = ByteBpe.broadcast(docs.sparkSession, tokenizer_path)
    encode_udf = make_text_udf(
        docs.sparkSession, lambda texts: _encode_batch(texts, encoder.value), "binary"
    )
    return _with_token_count(docs.withColumn("ids", encode_udf("text")))


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the concatenated vocabulary strings for ``ids``, including special tokens.

    Null ``ids`` decode to an empty string, out-of-vocabulary IDs are skipped, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    spark = encoded_df.sparkSession
    vocabulary = spark.sparkContext.broadcast(
        ByteBpe.load(spark, tokenizer_path).vocabulary
    )
    return encoded_df.withColumn(
        "decoded",
        make_text_udf(
            spark, lambda ids: _decode_batch(ids, vocabulary.value), "string"
        )("ids"),
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    encoder = ByteBpe.broadcast(docs.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode_batch(texts, encoder.value)
        return to_struct_array(
            ids=ids, decoded=_decode_batch(ids, encoder.value.vocabulary)
        )

    round_trip_udf = make_text_udf(
        docs.sparkSession, encode_and_decode, "ids binary, decoded string"
    )
    return _with_token_count(expand_struct(docs, round_trip_udf("text")))


def unpack_ids(ids: Column | str) -> Column:
    """Unpack binary token IDs into an array of integers."""
    num_tokens = (length(ids) / ID_TYPE.itemsize).cast("int")

    def read_id(_: Column, index: Column) -> Column:
        big_endian_bytes = (
            substring(ids, index * ID_TYPE.itemsize + byte, 1)
            for byte in range(ID_TYPE.itemsize, 0, -1)
        )
        return conv(F.hex(concat(*big_endian_bytes)), 16, 10).cast("long")

    return transform(array_repeat(lit(0), num_tokens), read_id)


class ByteBpe(ChunkEncoder):
    """The merge rules and vocabulary of a byte-level BPE tokenizer."""

    integer_type = "i4"

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        _validate_byte_level_tokenizer(config)
        vocabulary = config["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self.ids = {
            _from_vocab_string(token): token_id
            for token, token_id in vocabulary.items()
        }
        self.specials = {
            added_token["content"]: added_token["id"]
            for added_token in config["added_tokens"]
        }
        self._byte_ids = [self.ids[bytes([byte])] for byte in range(0x100)]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocabulary[left + right] for left, right in merges]
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.content = {
            token_id: token_bytes for token_bytes, token_id in self.ids.items()
        }
        self.content |= {
            token_id: token.encode() for token, token_id in self.specials.items()
        }
        # The last entry is an empty placeholder for unknown IDs.
        self.vocabulary = pa.array(
            [
                self.content.get(token_id, b"")
                for token_id in range(max(self.content) + 2)
            ]
        )

    def code(self, chunk: str) -> bytes:
        if chunk in self.specials:
            return array("i", [self.specials[chunk]]).tobytes()
        pieces = self.split(chunk)
        if len(pieces) == 1:
            return array("i", self.merge(chunk.encode())).tobytes()
        return b"".join(map(self.coded.__getitem__, pieces))

    def split(self, chunk: str) -> list[str]:
        """Split a chunk on special tokens, keeping them, or pre-tokenize it if it has none."""
        if self._special.search(chunk):
            return [part for part in self._special.split(chunk) if part]
        if _NON_LATIN_PATTERN.search(chunk):
            return [
                _from_vocab_string(piece).decode()
                for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chunk)
            ]
        return _PRETOKENIZE_PATTERN.findall(chunk)

    def merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merge rule applies.

        The heap uses lazy deletion: an entry is stale if the pair at its position no longer has its rank.
        """
        get_rank = self._ranks.get
        symbols = [*map(self._byte_ids.__getitem__, piece), _REMOVED_TOKEN]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[second_pos])) != rank:
                continue
            symbols[pos] = symbol = self._merged[rank]
            symbols[second_pos] = _REMOVED_TOKEN
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((symbols[left], symbol))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((symbol, symbols[right]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _REMOVED_TOKEN]


def _encode_batch(texts: pa.Array, encoder: ByteBpe) -> pa.Array:
    ids, offsets = encoder.code_texts(texts)
    return pa.array(
        [
            token_ids.tobytes()
            for token_ids in np.split(ids.astype(ID_TYPE), offsets[1:-1])
        ],
        pa.binary(),
    )


def _decode_batch(ids: pa.Array, vocabulary: pa.Array) -> pa.Array:
    packed, offsets = to_utf8_buffers(ids)
    data, token_offsets = to_utf8_buffers(
        vocabulary.take(np.minimum(packed.view(ID_TYPE), len(vocabulary) - 1))
    )
    texts = np.split(data, token_offsets[offsets[1:-1] // ID_TYPE.itemsize])
    return pa.array(
        [text.tobytes().decode(errors="replace") for text in texts], pa.string()
    )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (length("ids") / ID_TYPE.itemsize).cast("long")
    )


def to_vocab_string(text: str) -> str:
    """Convert text to the byte-level representation used in vocabulary files."""
    return text.encode().decode("latin-1").translate(_BYTE_TO_CHAR)


def _from_vocab_string(vocab_string: str) -> bytes:
    return vocab_string.translate(_CHAR_TO_BYTE).encode("latin-1")


def _validate_byte_level_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that neither normalises nor adds to its text"
        )
