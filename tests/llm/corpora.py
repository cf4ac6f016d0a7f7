"""Small document DataFrames for tests. All text, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, create_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu sa si su ra ri ru".split(),
    "bb": "sch ber ung keit lich ver ein ach über gen öst zu pf".split(),
    "cc": "ка ли мо ре ство ни по ва да ре ну жи".split(),
}
# Names that collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = [
    *(
        "rank",
        "node",
        "key",
        "count",
        "hash",
        "item",
        "point",
        "term",
        "row",
        "words",
        "digest_high",
        "a.b",
    ),
    *(
        "_rank",
        "_NODE",
        "_point",
        "_cell",
        "_fields",
        "_spans",
        "_verdict",
        "_digest_low",
        "_item",
        "_signed",
    ),
    *("_first", "_number", "_salt"),
]


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a document DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_df(
        spark,
        [
            (doc_id, text, "aa", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        SCHEMA,
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "aa", "web", 0),
    (1, generate_text(1, 80), "aa", "web", 0),
    (2, generate_text(1, 80), None, None, None),
    (3, None, "aa", "web", 0),
    (4, "", "aa", "web", 0),
    (5, " \t\n", "aa", "web", 0),
    (5, "one id, another text 探头 𝒳 \0", "aa", "web", 0),
    (-7, generate_text(7, 30_000), "aa", "web", 0),
    (8, "z" * 20_000, None, "web", 0),
    (None, generate_text(9, 80), "aa", "web", 0),
    (None, None, None, None, None),
]


def create_edge_case_documents(
    spark: SparkSession, stale_columns: Sequence[str] = ()
) -> DataFrame:
    """Create null, empty, long and duplicate documents, with passthrough columns and ``stale_columns`` to overwrite."""
    return create_df(spark, EDGE_CASE_ROWS, SCHEMA).withColumns(
        {name: lit(name) for name in [*PASSTHROUGH_COLUMNS, *stale_columns]}
    )


def collect_and_check_passthrough(
    result: DataFrame, added_columns: Sequence[str]
) -> list:
    """Collect ``result``, asserting that it matches :func:`create_edge_case_documents` apart from ``added_columns``."""
    assert sorted(result.columns[5:]) == sorted([*PASSTHROUGH_COLUMNS, *added_columns])
    rows = result.collect()
    assert_same_rows([row[:5] for row in rows], EDGE_CASE_ROWS)
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)
    return rows
