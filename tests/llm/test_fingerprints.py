"""Tests that I-Match signatures depend only on terms within the lexicon's document frequency range."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from dayfold.llm.fingerprints import (
    Lexicon,
    fingerprint_documents,
    signature_similarity,
)
from tests.llm.corpora import (
    create_documents,
    create_edge_case_documents,
    collect_and_check_passthrough,
)
from tests.support import assert_same_rows, create_df

TEXTS = [
    f"the only{doc_id} "
    + " ".join(f"w{word}" for word in random.Random(doc_id).sample(range(2_000), 100))
    for doc_id in range(200)
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon(create_documents(spark, TEXTS))


def test_lexicon_filters_terms_by_document_frequency(lexicon):
    doc_frequencies = Counter(
        word for text in TEXTS for word in set(text.split())
    ).values()
    assert lexicon.terms.count() == sum(
        count > 1 and math.log(200 / count) >= 1.5 for count in doc_frequencies
    )


def test_similarity_ignores_order_case_and_non_lexicon_terms_and_decreases_with_edits(
    spark, lexicon
):
    def build_variants(text: str, other_text: str) -> dict[str, list[str]]:
        words = text.split()
        other_words = other_text.split()
        return {
            "restyled": [f"{word.upper()}," for word in reversed(words[2:] * 2)]
            + ["tpyo"],
            "touched": words[:-1],
            "halved": words[:50] + other_words[50:],
            "unrelated": other_words,
        }

    pairs = zip(TEXTS, TEXTS[1:])
    rows = [
        (kind, text, " ".join(words))
        for text, other_text in pairs
        for kind, words in build_variants(text, other_text).items()
    ]
    edits = create_df(spark, rows, "kind STRING, text STRING, edited STRING")
    with_signatures = lexicon.sign(lexicon.sign(edits), "edited", "others")
    mean_similarity = dict(
        with_signatures.withColumn(
            "alike", signature_similarity("signatures", "others")
        )
        .groupBy("kind")
        .avg("alike")
        .collect()
    )
    assert (
        1
        == mean_similarity["restyled"]
        > mean_similarity["touched"]
        > 0.7
        > mean_similarity["halved"]
        > 5 * mean_similarity["unrelated"]
    )


@pytest.mark.usefixtures("as_if_large")
def test_signatures_match_with_and_without_broadcast(spark, lexicon):
    docs = (
        create_edge_case_documents(spark)
        .unionByName(create_documents(spark, TEXTS[:20]), allowMissingColumns=True)
        .filter("doc_id >= 0")
    )
    assert_same_rows(
        Lexicon(create_documents(spark, TEXTS), max_broadcast_terms=0).sign(docs),
        lexicon.sign(docs),
    )


def test_edge_case_fingerprints_match_iff_terms_match(spark):
    added_columns = ["signatures", "fingerprint"]
    rows = collect_and_check_passthrough(
        fingerprint_documents(create_edge_case_documents(spark, added_columns)),
        added_columns,
    )
    pairs = {((row.text or "").strip(), row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_handles_empty_input(spark):
    assert fingerprint_documents(create_documents(spark, [])).collect() == []
