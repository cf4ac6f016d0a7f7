"""Byte-order mark (BOM) escaping, to preserve a leading U+FEFF in the first line of a text file."""

from __future__ import annotations

import codecs
import gzip
import zlib

from dayfold.storage import Storage

_HEAD_BYTES = 1024


def escape_leading_bom(storage: Storage, path: str, compression: str | None) -> str:
    """Return ``path`` or, if its text starts with U+FEFF, the path of a sibling copy with an extra BOM prepended.

    Spark and Hive strip one BOM from the start of a file, even if it is part of the data.
    """
    head = storage.read_start(path, _HEAD_BYTES)
    bom = codecs.BOM_UTF8
    if compression == "gzip":
        head = zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(head, len(bom))
        bom = gzip.compress(bom)
    if not head.startswith(codecs.BOM_UTF8):
        return path
    storage.copy_after(bom, path, f"{path}.marked")
    return f"{path}.marked"
