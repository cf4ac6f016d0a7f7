"""Tests for relational database reads and writes, using an embedded database."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.types import StructType

from dayfold import schemas
from dayfold.database import validate_identifier
from dayfold.dialects import get_dialect
from dayfold.sinks.database import StagingTable, insert_rows
from tests.support import create_df


def store(database, table, rows, schema):
    insert_rows(
        database, table, create_df(database.spark, rows, schema), [schema.split()[0]]
    )


@pytest.mark.usefixtures("spark")
def test_mysql_dialect_generates_mysql_specific_sql():
    dialect = get_dialect("jdbc:mysql://database.invalid/sensors")
    update_sql, insert_sql = StagingTable(
        dialect, "waiting", StructType.fromDDL(schemas.TEMPERATURES), ["sensor"]
    ).upsert("stored")
    join_condition = (
        "t.sensor = s.sensor AND CAST(t.sensor AS BINARY) = CAST(s.sensor AS BINARY)"
    )
    assert (
        update_sql
        == f"UPDATE stored t JOIN waiting s ON {join_condition} SET t.temp = s.temp"
    )
    assert insert_sql.endswith(
        f"WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE {join_condition})"
    )
    assert (
        dialect.index_on(StructType.fromDDL("id STRING, day INT"), ["id", "day"])
        == "(id(191), day)"
    )
    assert dialect.literal("a\\' OR 1") == "'a\\\\'' OR 1'"


@pytest.mark.parametrize("name", ["a; DROP TABLE b", "a b", "", "1a", "a.b.c"])
def test_rejects_unsafe_sql_identifiers(name):
    with pytest.raises(ValueError, match="plain SQL name"):
        validate_identifier(name)
