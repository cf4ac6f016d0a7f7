"""SQL dialects for the supported relational databases.

Statements alias the target table as ``t`` and the staging table as ``s``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql.types import DataType, StringType, StructType


class Dialect:
    """Standard SQL, as supported by PostgreSQL 15 and later."""

    key_text_type = "VARCHAR"
    text_type = "TEXT"
    other_types = {
        "bigint": "BIGINT",
        "int": "INTEGER",
        "double": "DOUBLE PRECISION",
        "boolean": "BOOLEAN",
    }
    sorts_nulls_last = True
    # Maximum length of a string key in UTF-16 code units, or None if unlimited.
    max_key_length: int | None = None

    def column_type(self, data_type: DataType, is_key: bool) -> str:
        if isinstance(data_type, StringType):
            return self.key_text_type if is_key else self.text_type
        return self.other_types[data_type.simpleString()]

    def literal(self, value: int | str) -> str:
        return (
            "'" + value.replace("'", "''") + "'"
            if isinstance(value, str)
            else str(int(value))
        )

    def index_on(self, schema: StructType, key_columns: Sequence[str]) -> str:
        """Return the index definition for the key. Strings use a hash index because a B-tree rejects long values."""
        return (
            f"USING HASH ({key_columns[0]})"
            if _is_string_column(schema, key_columns[0])
            else f"({', '.join(key_columns)})"
        )

    def numbered(self, source: str, sort_keys: Mapping[str, str]) -> str:
        """Build a query that selects the aliased sort keys and the row number in their order, as ``place``."""
        return f"SELECT {_format_select_list(sort_keys)}, ROW_NUMBER() OVER (ORDER BY {', '.join(sort_keys.values())}) AS place FROM {source}"

    def sortable_text(self, column: str) -> str:
        """Return an expression that converts a prefix of any text column to a sortable type."""
        return f"CAST({column} AS VARCHAR(64))"

    def exact_text(self, column: str) -> str:
        """Return an expression that distinguishes strings the database would otherwise treat as equal."""
        return column

    def same_text(self, left: str, right: str) -> str:
        """Build an equality predicate that is sensitive to case and trailing spaces and can still use an index."""
        return f"{left} = {right}"

    def same_key(
        self, schema: StructType, key_columns: Sequence[str], staging_alias: str = "s"
    ) -> str:
        return " AND ".join(
            (
                self.same_text(f"t.{name}", f"{staging_alias}.{name}")
                if _is_string_column(schema, name)
                else f"t.{name} = {staging_alias}.{name}"
            )
            for name in key_columns
        )

    def update_from(
        self,
        target_table: str,
        staging_table: str,
        condition: str,
        updates: Mapping[str, str],
    ) -> str:
        assignments = ", ".join(f"{name} = {value}" for name, value in updates.items())
        return f"MERGE INTO {target_table} t USING {staging_table} s ON {condition} WHEN MATCHED THEN UPDATE SET {assignments}"


class DerbyDialect(Dialect):
    """Apache Derby, which is bundled with Spark. It ignores trailing spaces and cannot compare CLOBs."""

    key_text_type = "VARCHAR(32672)"
    text_type = "CLOB"
    # At up to three bytes per code unit, this fits within the half-page limit on an index entry.
    max_key_length = 5_000

    def index_on(self, schema: StructType, key_columns: Sequence[str]) -> str:
        return f"({', '.join(key_columns)})"

    def numbered(self, source: str, sort_keys: Mapping[str, str]) -> str:
        ordered_query = f"SELECT {_format_select_list(sort_keys)} FROM {source} ORDER BY {', '.join(sort_keys)}"
        return f"SELECT o.*, ROW_NUMBER() OVER () AS place FROM ({ordered_query}) o"

    def exact_text(self, column: str) -> str:
        return f"LENGTH({column})"

    def same_text(self, left: str, right: str) -> str:
        return f"{left} = {right} AND LENGTH({left}) = LENGTH({right})"


class MySQLDialect(Dialect):
    """MySQL and MariaDB, which default to case-insensitive collations and do not support MERGE."""

    key_text_type = text_type = "LONGTEXT"
    sorts_nulls_last = False

    def literal(self, value: int | str) -> str:
        return super().literal(
            value.replace("\\", "\\\\") if isinstance(value, str) else value
        )

    def index_on(self, schema: StructType, key_columns: Sequence[str]) -> str:
        return f"({', '.join(name + '(191)' if _is_string_column(schema, name) else name for name in key_columns)})"

    def sortable_text(self, column: str) -> str:
        return f"LEFT({column}, 64)"

    def exact_text(self, column: str) -> str:
        return f"CAST({column} AS BINARY)"

    def same_text(self, left: str, right: str) -> str:
        return f"{left} = {right} AND CAST({left} AS BINARY) = CAST({right} AS BINARY)"

    def update_from(
        self,
        target_table: str,
        staging_table: str,
        condition: str,
        updates: Mapping[str, str],
    ) -> str:
        assignments = ", ".join(
            f"t.{name} = {value}" for name, value in updates.items()
        )
        return f"UPDATE {target_table} t JOIN {staging_table} s ON {condition} SET {assignments}"


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL."""
    dialects = {"derby": DerbyDialect, "mysql": MySQLDialect, "mariadb": MySQLDialect}
    return dialects.get(url.removeprefix("jdbc:").partition(":")[0], Dialect)()


def _is_string_column(schema: StructType, column: str) -> bool:
    return isinstance(schema[column].dataType, StringType)


def _format_select_list(expressions: Mapping[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
