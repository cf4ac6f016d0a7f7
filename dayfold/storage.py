"""File system utilities for operations that Spark's readers and writers do not cover."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share the same disk."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="dayfold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize as Parquet, which is faster than :func:`checkpoint_reliably` for large, repeatedly read data."""
    output_dir = f"{get_shared_dir(df.sparkSession)}/dayfold_{uuid.uuid4().hex}"
    df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


class Storage:
    """File operations on any Hadoop-compatible file system available to Spark.

    An instance deletes only the paths it owns: those generated by :meth:`new_path`, and those moved
    from an owned path and registered with :meth:`follow`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._own: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def children(self, directory: str) -> list[str]:
        """List the sorted names in a directory, if it exists, excluding those that Spark and Hive treat as hidden."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a path into an existing directory. Idempotent, even if the same move runs concurrently."""
        fs, hadoop_path = self._locate(source)
        with self._unless_gone(source):
            if fs.exists(hadoop_path) and not fs.rename(
                hadoop_path, self._path_class(target)
            ):
                raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str | None:
        """Read a small file as text, or return ``None`` if it does not exist."""
        fs, hadoop_path = self._locate(path)
        with self._unless_gone(path), closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
        return None

    def read_start(self, path: str, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of a file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def read_blocks(self, path: str, block_bytes: int = 1 << 20) -> Iterator[bytes]:
        """Stream a file of any size, one block at a time."""
        fs, hadoop_path = self._locate(path)
        # Py4J decodes arrays byte by byte, but strings in bulk. Latin-1 maps each byte to one character.
        buffer = getattr(self._jvm, "java.nio.CharBuffer").allocate(block_bytes)
        with closing(
            getattr(self._jvm, "java.io.InputStreamReader")(
                fs.open(hadoop_path), "ISO-8859-1"
            )
        ) as reader:
            while reader.read(buffer.clear()) > 0:
                yield buffer.flip().toString().encode("latin-1")

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or ``None`` if the file does not exist."""
        fs, hadoop_path = self._locate(path)
        with self._unless_gone(path):
            return fs.getFileStatus(hadoop_path).getLen()
        return None

    def copy_after(self, header: bytes, source: str, target: str) -> None:
        """Copy ``source`` to a new file at ``target``, prepending ``header``."""
        fs, hadoop_path = self._locate(source)
        with closing(fs.open(hadoop_path)) as reader, closing(
            fs.create(self._path_class(target), False)
        ) as writer:
            writer.write(header)
            reader.transferTo(writer)

    def write_whole(self, path: str, content: str | bytes) -> None:
        """Write a new small file atomically, creating any missing parent directories."""
        temp_path = self.new_path(posixpath.dirname(path), prefix="_draft-")
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        self.move(temp_path, path)
        self.follow(temp_path, path)

    def new_path(self, parent: str, prefix: str = "") -> str:
        """Generate a unique path under ``parent`` and mark it as owned, so it can be deleted later."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    def follow(self, source: str, target: str) -> None:
        """Record a move, marking ``target`` as owned if ``source`` or one of its parent directories was."""
        if source in self._own:
            self._own.remove(source)
            self._own.add(target)
        elif any(parent in self._own for parent in _parent_dirs(source)):
            self._own.add(target)

    def release(self, path: str) -> None:
        """Release ownership of a path so that this instance never deletes it."""
        self._own.discard(path)

    def discard_if_own(self, path: str) -> bool:
        """Delete the path if this instance owns it, and return whether it was deleted."""
        if path not in self._own:
            return False
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        self._own.remove(path)
        return True

    @contextmanager
    def _unless_gone(self, path: str) -> Iterator[None]:
        """Suppress I/O errors if the path does not exist, e.g. because another job has just moved it."""
        try:
            yield
        except (OSError, Py4JJavaError):
            if self.exists(path):
                raise

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def _parent_dirs(path: str) -> list[str]:
    return [path[:end] for end, char in enumerate(path) if char == "/"]
