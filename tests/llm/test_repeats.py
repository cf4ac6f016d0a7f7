"""Tests for substring deduplication against a brute-force count of every window."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayfold.llm.repeats import deduplicate_substrings
from dayfold.llm.suffixes import (
    AnchorSelector,
    longest_previous_factors,
    build_suffix_array,
)
from tests.llm.brute_force import find_duplicate_spans, without
from tests.llm.corpora import (
    create_documents,
    create_edge_case_documents,
    collect_and_check_passthrough,
    generate_text,
)


@settings(deadline=None)
@given(text=st.text("ab\0", min_size=6, max_size=60), depth=st.integers(1, 6))
def test_longest_previous_factors(text, depth):
    starts = np.arange(len(text) - depth + 1)
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text.encode(), np.uint8), starts, depth
    )
    prefix_lengths = [
        [
            len(commonprefix([text[start : start + depth], text[earlier_start:]]))
            for earlier_start in range(start)
        ]
        for start in suffix_array
    ]
    assert list(longest_previous_factors(suffix_array, lcp)) == [
        max(lengths, default=0) for lengths in prefix_lengths
    ]


@pytest.mark.parametrize("window", [1, 7, 8, 9, 10, 33, 400])
def test_anchors_cover_every_window_and_are_shift_invariant(window):
    selector = AnchorSelector(window)
    data = np.frombuffer(generate_text(0, 25_000).encode(), np.uint8)
    starts = selector.starts(data)
    assert (
        np.diff([-1, *starts, len(data) - selector.length + 1]).max() <= selector.reach
    )
    assert list(selector.starts(data[77:]) + 77) == list(starts[starts >= 77])


def generate_overlapping_texts(window: int) -> list[str | None]:
    """Generate texts with shared substrings of about ``window`` bytes, some very frequent, plus self-repeating texts."""
    rng = random.Random(window)
    source = generate_text("source", 4 * window)
    boilerplate = generate_text("everywhere", window)[: window + 5]

    def generate_fragment() -> str:
        start = rng.randrange(len(source))
        noise = "".join(rng.choices("aéè", k=rng.randrange(window)))
        return rng.choice(
            [
                source[start : start + window + rng.randint(-2, 2)],
                noise,
                noise + boilerplate,
            ]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(6)))
        for _ in range(150)
    ]
    window_and_halves = [
        source[::-1][:window],
        source[::-1][: window // 2],
        source[::-1][window // 2 : window],
    ]
    return [
        *texts,
        *texts[:9],
        *window_and_halves,
        None,
        "q" * window,
        "r" * (window + 1),
        "st" * 2 * window,
    ]


@pytest.mark.parametrize(
    ("window", "keep_first", "group"),
    [(3, True, 10**5), (40, True, 20), (40, False, 20), (400, False, 3_000)],
)
def test_removed_spans_match_reference_for_any_group_size(
    spark, window, keep_first, group
):
    texts = generate_overlapping_texts(window)
    rows = (
        deduplicate_substrings(
            create_documents(spark, texts), window, keep_first, group
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = find_duplicate_spans(texts, window, keep_first)
    assert [list(map(tuple, row.removed)) for row in rows] == expected
    assert [bytes(row.kept_bytes or b"") for row in rows] == list(
        map(without, texts, expected)
    )


def test_kept_text_drops_partially_removed_multibyte_character(spark):
    second_doc = (
        deduplicate_substrings(
            create_documents(spark, ["0123456789é", "->0123456789è!"]), 10
        )
        .filter("doc_id = 1")
        .first()
    )
    assert (bytes(second_doc.kept_bytes), second_doc.kept_text) == (b"->\xa8!", "->!")


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_copy_of_duplicate_edge_case_rows(spark):
    added_columns = ["removed", "kept_bytes", "kept_text"]
    rows = collect_and_check_passthrough(
        deduplicate_substrings(create_edge_case_documents(spark, added_columns), 100),
        added_columns,
    )
    shortened = sorted(
        (row.doc_id, row.kept_text) for row in rows if row.kept_text != row.text
    )
    assert shortened == [(1, ""), (2, ""), (8, "z")]


def test_handles_empty_input(spark):
    assert deduplicate_substrings(create_documents(spark, [])).collect() == []
