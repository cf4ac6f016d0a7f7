"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayfold.llm.components import connected_components
from dayfold.llm.minhash import HammingIndex, extract_shingles
from dayfold.llm.near_duplicates import group_near_duplicates
from dayfold.llm.tables import ScratchSpace
from tests.llm.brute_force import (
    near_duplicate_components,
    shingles,
    smallest_reachable,
)
from tests.llm.corpora import (
    create_documents,
    create_edge_case_documents,
    collect_and_check_passthrough,
    generate_text,
)
from tests.support import assert_same_rows, create_df


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text("aAbÉé \n\x0b\x1c\xa0", max_size=20), min_size=1, max_size=4
    ),
    length=st.integers(1, 5),
)
def test_shingle_counts_match_reference(texts, length):
    expected = [len(shingles(text, length)) for text in texts]
    assert (
        HammingIndex().sign(pa.array(texts), length).field("n_shingles").to_pylist()
        == expected
    )
    assert [len(extract_shingles(text.encode(), length)) for text in texts] == expected


@pytest.mark.parametrize("index", [HammingIndex(), HammingIndex(4, 7, 2)])
def test_signatures_within_hamming_radius_always_share_a_key(spark, index):
    def build_signature(mismatch_positions) -> list[int]:
        coordinates = [
            divmod(position, index.chunks) for position in mismatch_positions
        ]
        return [
            sum(
                200 << 8 * symbol
                for symbol, symbol_chunk in coordinates
                if symbol_chunk == chunk
            )
            for chunk in range(index.chunks)
        ]

    positions = range(index.chunks * index.width)
    within_radius = [
        [],
        positions[: index.radius],
        *(random.Random(seed).sample(positions, index.radius) for seed in range(50)),
    ]
    signatures = [
        *map(build_signature, within_radius),
        build_signature(positions[: index.radius + 1]),
    ]
    keys = index.keys(
        spark.createDataFrame(
            list(enumerate(signatures)), "node int, signature array<long>"
        )
    ).collect()
    baseline_keys = {key for node, key in keys if node == 0}
    assert {node for node, key in keys if key in baseline_keys} == set(
        range(len(within_radius))
    )
    assert list(index.compare(np.array(signatures[0]), np.array(signatures))[0]) == [
        True
    ] * len(within_radius) + [False]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *((nodes[40], node) for node in nodes[40:390]),
    ]
    edges += zip(nodes[390:], [*nodes[391:], nodes[390]])
    with ScratchSpace(spark) as scratch:
        roots = connected_components(
            create_df(spark, edges, "one BIGINT, other BIGINT"), scratch
        )
        assert_same_rows(
            roots,
            [
                pair
                for pair in smallest_reachable(nodes, edges).items()
                if pair[0] != pair[1]
            ],
        )


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate a large cluster near the similarity threshold, a chain of successive edits, and edge cases."""
    rng = random.Random(0)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = generate_text(rng.random(), 1)
        return " ".join(words)

    texts = [
        replace_random_words(generate_text("family", 150), rng.randint(1, 12))
        for _ in range(250)
    ] + [generate_text("chain", 150)]
    for _ in range(25):
        texts.append(replace_random_words(texts[-1], 3))
    texts += [generate_text(seed, 40) for seed in range(30)] + texts[:1] * 100
    texts += [
        "a b c d e f",
        "a b c d e",
        "a b c d",
        "Word",
        " wORD\n",
        "É",
        "é",
        "",
        "",
        None,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("length", "block_bytes"), [(2, 30_000), (5, 1 << 19)])
def test_components_match_all_pairs_reference(spark, length, block_bytes):
    texts = generate_near_duplicate_texts()
    actual = group_near_duplicates(
        create_documents(spark, texts), length, block_bytes=block_bytes
    )
    components = near_duplicate_components(dict(enumerate(texts)), length)
    expected = [
        (doc_id, len(shingles(texts[doc_id], length)), root, root == doc_id)
        for doc_id, root in components.items()
    ]
    assert_same_rows(
        actual.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_copy_of_duplicate_edge_case_rows(spark):
    added_columns = ["n_shingles", "component_id", "kept"]
    rows = collect_and_check_passthrough(
        group_near_duplicates(create_edge_case_documents(spark, added_columns)),
        added_columns,
    )
    assert sorted((row.doc_id, row.component_id) for row in rows if not row.kept) == [
        (1, 1),
        (2, 1),
    ]
    assert all(row.component_id == row.doc_id for row in rows if row.kept)


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_documents(spark, [])).collect() == []
