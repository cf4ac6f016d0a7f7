"""Hive metastore configuration and SQL queries over catalog tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class HiveCatalog:
    """Connection settings for a Hive metastore. Spark applies them only at session startup.

    ``conf_dir`` contains a ``hive-site.xml``. If the metastore ``version`` differs from Spark's built-in one,
    its client ``jars`` are required.
    """

    conf_dir: str | None = None
    version: str | None = None
    jars: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def session_settings(self) -> dict[str, str]:
        hive_conf = {**self._site_properties(), **self.properties}
        settings = {
            "spark.sql.catalogImplementation": "hive",
            "spark.sql.hive.metastore.version": self.version,
            "spark.sql.hive.metastore.jars": self.jars,
            "spark.sql.warehouse.dir": hive_conf.get("hive.metastore.warehouse.dir"),
            **{f"spark.hadoop.{name}": value for name, value in hive_conf.items()},
        }
        return {name: value for name, value in settings.items() if value is not None}

    def _site_properties(self) -> dict[str, str]:
        if self.conf_dir is None:
            return {}
        site_xml = ElementTree.parse(Path(self.conf_dir) / "hive-site.xml")
        return {
            prop.findtext("name").strip(): prop.findtext("value", "")
            for prop in site_xml.iter("property")
        }


def query_database(spark: SparkSession, database: str, sql: str) -> DataFrame:
    """Run ``sql``, resolving unqualified table names against ``database``.

    The current database is restored once the names are resolved, so other users of the session see no change.
    """
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def query_rows(df: DataFrame, view_name: str, sql: str) -> DataFrame:
    """Register a batch or streaming DataFrame as the temporary view ``view_name`` and run ``sql``."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(sql)
