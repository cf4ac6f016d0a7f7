"""Tests that Storage reads file contents byte for byte."""

from __future__ import annotations

import pytest

from dayfold.storage import Storage


@pytest.mark.parametrize(
    "content", [b"", bytes(range(256)) * 3 + "\\n\\\\r\r\n\\\n 主流\n\\".encode()]
)
def test_read_blocks_respects_block_size_and_preserves_content(
    spark, tmp_path, content
):
    path = tmp_path / "file"
    path.write_bytes(content)
    for block_bytes in (11, 1 << 20):
        blocks = list(Storage(spark).read_blocks(str(path), block_bytes))
        assert b"".join(blocks) == content and all(
            0 < len(block) <= block_bytes for block in blocks
        )
    assert Storage(spark).read_start(str(path), 3) == content[:3]
