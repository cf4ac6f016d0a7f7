"""Compute exact token counts for every prefix of a text in a single pass."""

from __future__ import annotations

from array import array
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    least,
    lit,
    size,
    transform,
    when,
)

from dayfold.llm.bpe import ByteBpe
from dayfold.llm.chunks import BoundedCache
from dayfold.llm.tasks import to_list_array, make_text_udf


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, where element ``i`` is the token count of the first ``i`` characters.

    Each count matches encoding that prefix on its own with the ``tokenizers`` library and this byte-level BPE file.
    It can differ from the number of full-text tokens up to that position, and can decrease as a word gets longer.
    Once the array is stored, :func:`count_prefix_tokens` and :func:`longest_prefix_within` need no tokenizer.
    Null or empty text yields ``[0]``. No shuffle is required.
    """
    counter = PrefixCounter.broadcast(docs.sparkSession, tokenizer)

    def count_batch(texts: pa.Array) -> pa.Array:
        deltas, offsets = counter.value.code_texts(texts)
        cumulative = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
        offsets = offsets + np.arange(len(offsets))
        return to_list_array(
            cumulative - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)), offsets
        )

    counted = docs.withColumn(
        "prefix_tokens",
        make_text_udf(docs.sparkSession, count_batch, "array<int>")("text"),
    )
    return counted.withColumn("n_tokens", element_at("prefix_tokens", -1).cast("long"))


def count_prefix_tokens(num_chars: Column | int) -> Column:
    """Look up the token count of the first ``num_chars`` characters in ``prefix_tokens``."""
    return get(
        "prefix_tokens", least(lit(num_chars), size("prefix_tokens") - 1).cast("int")
    )


def longest_prefix_within(max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix within ``max_tokens``, or null if the limit is negative."""
    text_length = size("prefix_tokens") - 1
    valid_lengths = transform(
        "prefix_tokens", lambda count, length: when(count <= max_tokens, length)
    )
    return when(count_prefix_tokens(text_length) <= max_tokens, text_length).otherwise(
        array_max(valid_lengths)
    )


class PrefixCounter(ByteBpe):
    """Encodes each character as the delta it contributes to the prefix token count.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its
    own bytes. So of the tokens that could end a prefix, exactly one is compatible with the last token of the
    preceding prefix, and the token count is that shorter prefix's count plus one.
    """

    integer_type = "i2"

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._can_follow = BoundedCache(self._stay_apart)

    def code(self, chunk: str) -> bytes:
        pieces = self.split(chunk)
        if not self.specials.keys().isdisjoint(pieces):
            return self._around_specials(pieces)
        if len(pieces) > 1:
            return self._of_pieces(pieces)

        chunk_bytes = chunk.encode()
        counts = self._counts_by_byte(chunk_bytes)
        if len(chunk_bytes) > len(chunk):
            counts = [
                counts[end]
                for end in accumulate(map(len, map(str.encode, chunk)), initial=0)
            ]
        if len(chunk) == 3 and chunk[0] == "'":
            # An incomplete contraction is pre-tokenized differently.
            counts[2] = self._total(chunk[:2])
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _counts_by_byte(self, piece: bytes) -> list[int]:
        get_token_id = self.ids.get
        can_follow = self._can_follow
        last_tokens, counts, start = [None], [0], 0
        for end in range(1, len(piece) + 1):
            # Usually the last token just extends by one byte. Otherwise, try candidates from shortest to longest.
            cursor = end
            while (token := get_token_id(piece[start:end])) is None or not can_follow[
                last_tokens[start], token
            ]:
                start = cursor = cursor - 1
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _stay_apart(self, pair: tuple[int | None, int]) -> bool:
        tokens = [token for token in pair if token is not None]
        return self.merge(b"".join(map(self.content.get, tokens))) == tokens

    def _of_pieces(self, pieces: list[str]) -> bytes:
        """Concatenate the deltas of each piece, correcting for whitespace at piece boundaries.

        The last character of a whitespace run belongs to the next piece, unless the prefix ends at that character.
        """
        deltas = array("h", b"".join(map(self.coded.__getitem__, pieces)))
        offset = 0
        for piece, next_piece in zip(pieces, pieces[1:]):
            offset += len(piece)
            if piece.isspace() and offset + 1 < len(deltas):
                correction = (
                    self._total(piece + next_piece[0])
                    - self._total(piece)
                    - self._total(next_piece[0])
                )
                deltas[offset] += correction
                deltas[offset + 1] -= correction
        return deltas.tobytes()

    def _around_specials(self, pieces: list[str]) -> bytes:
        """Compute deltas, treating each special token as plain text until its last character."""
        deltas, plain_text = array("h"), ""
        for piece in pieces:
            if piece in self.specials:
                partial_deltas = array("h", self.coded[plain_text + piece[:-1]])
                deltas += partial_deltas
                deltas.append(self._total(plain_text) + 1 - sum(partial_deltas))
            plain_text = "" if piece in self.specials else piece
        return deltas.tobytes() + self.coded[plain_text]

    def _total(self, chunk: str) -> int:
        return sum(array("h", self.coded[chunk]))
