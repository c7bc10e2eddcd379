"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path parts with single slashes, preserving a URI scheme such as ``s3a://``."""
    return "/".join([folder.rstrip("/"), *parts])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_names(
    spark: SparkSession, folder: str, include_hidden: bool = False
) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist.

    Names starting with ``_`` or ``.`` are treated as hidden.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name for name in names if include_hidden or not name.startswith(("_", "."))
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def move_files(
    spark: SparkSession, names: Iterable[str], source: str, target: str
) -> None:
    """Move files from ``source`` to ``target`` in the given order, without overwriting."""
    fs, target_folder = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_folder)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for name in names:
        source_path = path_cls(source, name)
        target_path = path_cls(target, name)
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"cannot move {name} from {source} to {target}")


class ManagedFolders:
    """Allocates unique folder names under ``parent`` and only deletes the folders it tracks."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark, self._parent = spark, parent
        self._names: list[str] = []

    def new_name(self) -> str:
        """Generate, track and return a unique folder name."""
        self._names.append(uuid.uuid4().hex)
        return self.newest_name

    @property
    def newest_name(self) -> str:
        return self._names[-1]

    def remove_all_but(self, retained_name: str) -> None:
        """Permanently delete all tracked folders except ``retained_name``."""
        for name in self._names:
            fs, hadoop_path = _get_filesystem_and_path(
                self._spark, join_path(self._parent, name)
            )
            if name != retained_name and fs.exists(hadoop_path):
                if not fs.delete(hadoop_path, True):
                    raise OSError(f"cannot remove {name} from {self._parent}")


def create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named temporary folder that is deleted when the application exits."""
    path = join_path(parent, f"playtrail-scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, staging_path = _get_filesystem_and_path(
        spark, join_path(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(path)
