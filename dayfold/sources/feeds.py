"""Kafka and file sources that produce messages or sensor readings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, unix_millis

from dayfold import schemas
from dayfold.functions.text import strip_terminator
from dayfold.operators.readings import parse_reading_lines
from dayfold.operators.rows import REASON_COLUMN
from dayfold.sources.pacing import file_bytes_per_batch, rows_per_batch

KAFKA_SCHEME = "kafka://"


def decode_messages(kafka_df: DataFrame) -> DataFrame:
    """Decode records from Spark's Kafka source into messages with a partition, offset, timestamp and UTF-8 value."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("msg_offset"),
        unix_millis("timestamp").alias("appended_ms"),
        make_valid_utf8(col("value").cast("string")).alias("value"),
    )


def readings_in_messages(messages: DataFrame, layout: str) -> DataFrame:
    """Parse message values in the line format ``layout`` into readings.

    Messages already merged into a total order keep their ``seq``; otherwise the offset is used.
    A malformed line yields a reading with null fields and its raw text, so that jobs can quarantine it.
    """
    lines_df = messages.withColumns(
        {"value": strip_terminator(col("value")), "layout": lit(layout)}
    )
    return (
        parse_reading_lines(lines_df)
        .withColumn("seq", col("seq" if "seq" in messages.columns else "msg_offset"))
        .withColumnRenamed("appended_ms", "arrived_ms")
        .drop("layout", REASON_COLUMN)
    )


@dataclass(frozen=True)
class Feed:
    """A topic, ``kafka://host:port,host:port/topic``, or a folder of files in ``file_format``.

    ``options`` go to Spark's reader. Unless they say otherwise, the size of the cluster bounds each batch.
    """

    address: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_topic(self) -> bool:
        return self.address.startswith(KAFKA_SCHEME)

    def reader_options(self, spark: SparkSession) -> dict[str, str | int]:
        if not self.is_topic:
            # Spark does not allow maxFilesPerTrigger and maxBytesPerTrigger to be set together.
            limit = (
                {}
                if "maxFilesPerTrigger" in self.options
                else {"maxBytesPerTrigger": file_bytes_per_batch(spark)}
            )
            return {"recursiveFileLookup": "true", **limit, **self.options}
        brokers, _, topic = self.address.removeprefix(KAFKA_SCHEME).partition("/")
        if not brokers or not topic:
            raise ValueError(
                f"expected {KAFKA_SCHEME}host:port/topic, got {self.address}"
            )
        return {
            "kafka.bootstrap.servers": brokers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": rows_per_batch(spark),
            **self.options,
        }

    def rows(
        self, spark: SparkSession, schema: str, *, streaming: bool = True
    ) -> DataFrame:
        """Read files with the given ``schema``, or topic records with the Kafka source's fixed schema."""
        reader = (spark.readStream if streaming else spark.read).options(
            **self.reader_options(spark)
        )
        if self.is_topic:
            return reader.format("kafka").load()
        return reader.format(self.file_format).schema(schema).load(self.address)

    def messages(self, spark: SparkSession, *, streaming: bool = True) -> DataFrame:
        """Read the source as messages. Lines from text files have a ``file_name`` but no offset or timestamp."""
        if self.is_topic:
            return decode_messages(
                self.rows(spark, schemas.MESSAGES, streaming=streaming)
            )
        if self.file_format == "text":
            lines_df = self.rows(spark, "value STRING", streaming=streaming)
            return lines_df.withColumn("file_name", col("_metadata.file_path"))
        return self.rows(spark, schemas.MESSAGES, streaming=streaming)

    def readings(
        self, spark: SparkSession, layout: str = "comma", *, streaming: bool = True
    ) -> DataFrame:
        """Read the source as readings, loading typed files directly or parsing Kafka messages with ``layout``.

        Offsets are not unique across partitions. For a unique ``seq``, pass :meth:`messages` to ``streaming.merging``.
        """
        if self.is_topic:
            return readings_in_messages(
                self.messages(spark, streaming=streaming), layout
            )
        return self.rows(spark, schemas.READINGS, streaming=streaming)
