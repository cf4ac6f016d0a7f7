"""File-based tables in the ``key=value`` partition layout that Hive and Spark read.

Spark's streaming file sink is exactly-once only for readers that use its metadata log: a reader that
lists directories, as Hive does, also sees output from failed tasks, and the log prevents later
compaction. Here Spark writes each commit to a hidden staging directory, and completed files are renamed
into place. Like Spark checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from dayfold.sinks import catalog, sizing
from dayfold.sinks.journal import JournalEntry, Journal, Move
from dayfold.sinks.marks import escape_leading_bom
from dayfold.storage import Storage

log = logging.getLogger(__name__)

Partition = Mapping[str, str]

# Column holding the path of each row's data file.
FILE = "_file"
SMALL_FILE_BYTES = 16 * 1024**2

_DEFAULT_SUFFIXES = {"parquet": ".parquet", "text": ".txt"}


class StaleSnapshotError(RuntimeError):
    """Raised when a concurrent job has already replaced files that this commit would replace."""


@dataclass(frozen=True)
class Snapshot:
    """A fixed set of a table's data files and a DataFrame over exactly those files."""

    rows: DataFrame
    files: Sequence[str]

    def located(self) -> DataFrame:
        """Return the rows with :data:`FILE` added, to filter and pass to :meth:`PartitionedTable.files_of`."""
        return self.rows.withColumn(FILE, col("_metadata.file_path"))


class PartitionedTable:
    """A table stored under ``root``, with one directory level per string column in ``partition_by``.

    If ``schema`` is omitted, it is taken from the first write. If ``catalog_name`` is set, the table is
    registered as an external table and its partitions are kept in sync with the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        suffix: str | None = None,
        compression: str | None = None,
        max_rows_per_file: int | None = None,
        catalog_name: str | None = None,
    ) -> None:
        self.spark = spark
        self._storage = Storage(spark)
        self.root = self._storage.qualified(root)
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self.suffix = _DEFAULT_SUFFIXES[file_format] if suffix is None else suffix
        self.compression = compression
        self.max_rows_per_file = max_rows_per_file
        self.catalog_name = catalog_name
        self._schema = StructType.fromDDL(schema) if schema else None
        self._schema_file = f"{self.root}/_schema.json"
        self._journal = Journal(self._storage, self.root, self._settle)
        self._latest_name: str | None = None
        if catalog_name:
            self._storage.make_folder(self.root)
            catalog.create_table_if_not_exists(
                spark,
                catalog_name,
                self.schema,
                file_format,
                self.partition_by,
                self.root,
            )

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            if (schema_json := self._storage.read_text(self._schema_file)) is None:
                raise FileNotFoundError(f"nothing has been written to {self.root} yet")
            self._schema = StructType.fromJson(json.loads(schema_json))
        return self._schema

    @property
    def day_column(self) -> str:
        """The innermost partition column, which holds the date in a landing table."""
        return self.partition_by[-1]

    def read(self) -> DataFrame:
        """Read the table as an external reader would: through the catalog if registered, otherwise by path."""
        if self.catalog_name:
            self.spark.catalog.refreshTable(self.catalog_name)
            return self.spark.table(self.catalog_name).select(*self.schema.names)
        return self._load(self._folders_under(self.root))

    def snapshot(
        self, predicate: Callable[[Partition], bool] = lambda partition: True
    ) -> Snapshot:
        """Complete pending commits and snapshot the matching partitions. Files in other partitions are not listed."""
        self._journal.complete_pending()
        df = self._load(
            [
                path
                for path in self._folders_under(self.root)
                if predicate(self._partition_of(path))
            ]
        )
        return Snapshot(df, list(map(self._path_of, df.inputFiles())))

    def snapshot_of_days(self, days: Container[str]) -> Snapshot:
        return self.snapshot(lambda partition: partition[self.day_column] in days)

    def snapshot_of_files(self, files: Sequence[str]) -> Snapshot:
        return Snapshot(self._load(files), files)

    def files_of(self, df: DataFrame) -> Snapshot:
        """Snapshot the whole files containing any row of ``df``, which must come from :meth:`Snapshot.located`."""
        return self.snapshot_of_files(
            [self._path_of(uri) for (uri,) in df.select(FILE).distinct().collect()]
        )

    def has_commit(self, name: str) -> bool:
        """Complete pending commits and return whether the latest commit has this name."""
        self._journal.complete_pending()
        return self._journal.has_done(name)

    def commit(
        self,
        df: DataFrame,
        name: str | None = None,
        *,
        replacing: Snapshot | None = None,
        arranged: bool = False,
        provisional: bool = False,
        into: PartitionedTable | None = None,
    ) -> list[str]:
        """Append ``df``, remove the files in ``replacing``, and return the new file paths.

        Eventually both changes apply or neither does. Retrying the latest commit with the same ``name`` is a
        no-op. Files added after the snapshot was taken are preserved, so ingestion can continue while a day is
        rewritten. Replaced files are archived under ``_replaced``, unless this instance wrote them as a
        replacement or as ``provisional`` files.

        If ``arranged`` is true, ``df`` is written without repartitioning. If ``into`` is set, the rows are
        published to that table before the replaced files are removed from this one.
        """
        self._journal.complete_pending()
        if name and self._journal.has_done(name):
            log.info("%s already has commit %s", self.root, name)
            return []

        target = into or self
        commit_id = name or uuid.uuid4().hex
        staging_dir = self._storage.new_path(f"{target.root}/_staging")
        additions = target._stage(df, staging_dir, commit_id, arranged)
        removals = (
            [(file, self._set_aside(file, commit_id)) for file in replacing.files]
            if replacing
            else []
        )
        if missing_files := [
            file for file, _ in removals if not self._storage.exists(file)
        ]:
            self._storage.discard_if_own(staging_dir)
            raise StaleSnapshotError(
                f"{missing_files[0]} has been replaced since it was read"
            )
        self._journal.note(JournalEntry(commit_id, additions, removals))
        self._journal.complete_pending()

        if replacing or provisional:
            for staged, published in additions:
                self._storage.follow(staged, published)
        self._storage.discard_if_own(staging_dir)
        self._keep_receipt(name, commit_id)
        return [published for _, published in additions]

    def land(
        self,
        df: DataFrame,
        name: str | None = None,
        *,
        provisional: bool = False,
        sizes: Sequence[Row] | None = None,
    ) -> list[str]:
        """Commit ``df`` with minimal shuffling. It should be cheap to read more than once, such as a micro-batch.

        Pass the result of :func:`sizing.collect_partition_sizes` as ``sizes`` if it is already available.
        """
        should_repartition = bool(self.partition_by) and not self.max_rows_per_file
        if should_repartition:
            df = sizing.repartition_sparse_partitions(
                self._conformed(df), self.partition_by, sizes
            )
        return self.commit(
            df, name, arranged=should_repartition, provisional=provisional
        )

    def merge_small(self, files: Sequence[str]) -> list[str]:
        """Compact the small ``files`` that share a partition. Return the candidates for a later compaction."""
        small_files = [
            file
            for file in files
            if (size := self._storage.size(file)) is not None
            and size < SMALL_FILE_BYTES
        ]
        for file in set(files).difference(small_files):
            self._storage.release(file)
        file_counts = Counter(map(posixpath.dirname, small_files))
        single_files = [
            file for file in small_files if file_counts[posixpath.dirname(file)] == 1
        ]
        if len(single_files) == len(small_files):
            return single_files
        snapshot = self.snapshot_of_files(
            [file for file in small_files if file_counts[posixpath.dirname(file)] > 1]
        )
        return single_files + self.commit(snapshot.rows, replacing=snapshot)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Existing rows remain until the new ones are fully written."""
        self.commit(self._conformed(df), replacing=self.snapshot())

    def mark_complete(self, day: str) -> None:
        """Write the ``_SUCCESS`` marker that schedulers wait for to a day's partition."""
        marker = f"{self.root}/{self.day_column}={day}/_SUCCESS"
        if not self._storage.exists(marker):
            self._storage.write_whole(marker, "")

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the table schema, initializing the schema from ``df`` if there is none."""
        if self._schema is None and not self._storage.exists(self._schema_file):
            self._storage.write_whole(self._schema_file, df.schema.json())
        return df.select(*map(catalog.quoted_column, self.schema.names)).to(
            self.schema.toNullable()
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` for writing if the table is partitioned."""
        return (
            sizing.repartition_for_write(df, self.partition_by, self.max_rows_per_file)
            if self.partition_by
            else df
        )

    def _stage(
        self, df: DataFrame, staging_dir: str, name: str, arranged: bool
    ) -> list[Move]:
        """Write ``df`` to the staging directory and return each file's staged and final paths."""
        df = self._conformed(df) if arranged else self._arranged(self._conformed(df))
        options = {
            "compression": self.compression,
            "maxRecordsPerFile": self.max_rows_per_file,
        }
        writer = df.write.options(
            **{key: value for key, value in options.items() if value}
        )
        writer.format(self.file_format).partitionBy(*self.partition_by).save(
            staging_dir
        )
        moves = [
            (
                f"{path}/{file}",
                f"{self.root}{path.removeprefix(staging_dir)}/part-{name}-{index:05d}{self.suffix}",
            )
            for path in self._folders_under(staging_dir)
            for index, file in enumerate(self._storage.children(path))
        ]
        if self.file_format != "text":
            return moves
        return [
            (escape_leading_bom(self._storage, file, self.compression), target)
            for file, target in moves
        ]

    def _settle(self, entry: JournalEntry) -> None:
        """Archive the partitions a commit emptied, and sync added and dropped partitions to the catalog."""
        target_dirs = {posixpath.dirname(target) for _, target in entry.arriving}
        source_dirs = {posixpath.dirname(source) for source, _ in entry.leaving}
        written_dirs = [
            path for path in target_dirs if path.startswith(f"{self.root}/")
        ]
        emptied_dirs = [
            path
            for path in source_dirs - target_dirs - {self.root}
            if self._retire_if_empty(path, entry)
        ]
        log.info(
            "%s took %s: %d files in, %d out",
            self.root,
            entry.name,
            len(entry.arriving),
            len(entry.leaving),
        )
        if self.catalog_name:
            catalog.add_partitions(
                self.spark,
                self.catalog_name,
                {path: self._partition_of(path) for path in written_dirs},
            )
            catalog.drop_partitions(
                self.spark,
                self.catalog_name,
                [self._partition_of(path) for path in emptied_dirs],
            )
            self.spark.catalog.refreshTable(self.catalog_name)

    def _retire_if_empty(self, partition_dir: str, entry: JournalEntry) -> bool:
        if self._storage.children(partition_dir):
            return False
        archive_dir = self._set_aside(
            f"{partition_dir}/_emptied-{uuid.uuid4().hex}", entry.name
        )
        self._storage.make_folder(posixpath.dirname(archive_dir))
        self._storage.move(partition_dir, archive_dir)
        # A concurrent writer may have added a file between the emptiness check and the move.
        late_files = self._storage.children(archive_dir)
        for file in late_files:
            self._storage.make_folder(partition_dir)
            self._storage.move(f"{archive_dir}/{file}", f"{partition_dir}/{file}")
        return not late_files

    def _keep_receipt(self, name: str | None, commit_id: str) -> None:
        """Retain only the latest named commit's marker, since no other commit can be retried."""
        if name is None:
            self._journal.forget(commit_id)
            return
        if self._latest_name:
            self._journal.forget(self._latest_name)
        self._latest_name = name

    def _load(self, paths: Sequence[str]) -> DataFrame:
        """Read the given partition directories or files."""
        reader = self.spark.read.format(self.file_format)
        if any(map(self._storage.children, paths)):
            df = reader.schema(self.schema).load(list(paths), basePath=self.root)
        else:
            # Spark infers partition columns from file paths, so add them explicitly when there are no files.
            data_schema = StructType(
                [field for field in self.schema if field.name not in self.partition_by]
            )
            partition_cols = dict.fromkeys(self.partition_by, lit(None).cast("string"))
            df = reader.schema(data_schema).load([]).withColumns(partition_cols)
        return df.select(*map(catalog.quoted_column, self.schema.names))

    def _folders_under(self, base_dir: str) -> list[str]:
        """List the leaf partition directories under ``base_dir``, or ``base_dir`` itself if unpartitioned."""
        directories = [base_dir]
        for key in self.partition_by:
            directories = [
                f"{directory}/{child}"
                for directory in directories
                for child in self._storage.children(directory)
                if child.startswith(f"{key}=")
            ]
        return directories

    def _path_of(self, uri: str) -> str:
        return "/".join(
            [self.root, *unquote(uri).split("/")[-len(self.partition_by) - 1 :]]
        )

    def _partition_of(self, partition_dir: str) -> Partition:
        segments = (
            segment.partition("=")
            for segment in partition_dir.removeprefix(self.root).split("/")[1:]
        )
        return {key: unquote(value) for key, _, value in segments}

    def _set_aside(self, path: str, commit_id: str) -> str:
        return f"{self.root}/_replaced/{commit_id}{path.removeprefix(self.root)}"


def text_table(
    spark: SparkSession, root: str, day_column: str = "dt", **options: Any
) -> PartitionedTable:
    """Return a day-partitioned table of UTF-8 lines in ``value``. ``options`` go to :class:`PartitionedTable`."""
    schema = f"value STRING, {day_column} STRING"
    return PartitionedTable(
        spark, root, schema, partition_by=[day_column], file_format="text", **options
    )


def day_table(
    spark: SparkSession, root: str, columns: str, **options: Any
) -> PartitionedTable:
    """Return a Parquet table of ``columns`` partitioned by ``dt``. ``options`` go to :class:`PartitionedTable`."""
    return PartitionedTable(
        spark, root, f"{columns}, dt STRING", partition_by=["dt"], **options
    )


def open_existing_table(
    spark: SparkSession, root: str, partition_by: Sequence[str], **options: Any
) -> PartitionedTable:
    """Open an existing Parquet table, inferring the merged schema from its files."""
    columns = spark.read.parquet(
        root, mergeSchema=True, recursiveFileLookup=True
    ).schema.toDDL()
    schema = ", ".join([columns, *[f"{key} STRING" for key in partition_by]])
    return PartitionedTable(spark, root, schema, partition_by=partition_by, **options)


def extract_commit_name(file_name: Column) -> Column:
    """Extract the commit name from a data file name. For a streaming job, this identifies the batch."""
    return regexp_extract(file_name, r"\Apart-(.*)-[0-9]{5,}", 1)
