"""Encode text to token ids with a per-word cache, calling the ``tokenizers`` library only on cache misses."""

from __future__ import annotations

import json
import re
from array import array

import regex

from dayfold.llm.bpe import to_vocab_string
from dayfold.llm.chunks import ChunkEncoder

# On Latin-1 text, this normaliser sequence only lowercases and collapses whitespace.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PLAIN_LATIN_1 = re.compile(r"[\n\x20-\x7e\xa1-\xff]*")


class WordEncoder(ChunkEncoder):
    """Chunk encoder for any tokenizer that encodes each word independently.

    The library spends most of its time tracking offsets during normalisation and pre-tokenization. When those
    steps reduce to lowercasing and a word regex, plain Latin-1 chunks bypass them, and all case variants of a word
    share one cache entry.
    """

    integer_type = "u4"

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._word = _lower_case_word_pattern(json.loads(definition))
        self._merge = self.tokenizer.model.tokenize
        special_prefixes = {
            token.content[:2]
            for token in self.tokenizer.get_added_tokens_decoder().values()
        }
        self._maybe_special = re.compile(
            "|".join(map(re.escape, special_prefixes)) or "(?!)"
        )

    def code(self, chunk: str) -> bytes:
        if (
            self._word is None
            or not _PLAIN_LATIN_1.fullmatch(chunk)
            or self._maybe_special.search(chunk)
        ):
            return array(
                "I", self.tokenizer.encode(chunk, add_special_tokens=False).ids
            ).tobytes()
        words = self._word.findall(chunk.lower())
        if words and chunk == " " + words[0]:
            return array(
                "I", [token.id for token in self._merge(to_vocab_string(words[0]))]
            ).tobytes()
        return b"".join([self.coded[" " + word] for word in words])


def _lower_case_word_pattern(config: dict) -> regex.Pattern | None:
    """Return the word regex if the tokenizer is byte-level, lowercases and drops whitespace, otherwise None."""
    match config["normalizer"], config["pre_tokenizer"]:
        case {"normalizers": normalizers}, {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if normalizers == _LOWERCASE_NORMALIZERS and regex.findall(
            pattern, " a\n, 1 "
        ) == [
            "a",
            ",",
            "1",
        ]:
            return regex.compile(pattern)
    return None
