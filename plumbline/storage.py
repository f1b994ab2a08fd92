"""Helpers for paths, version folders, JSON metadata and scratch tables on any Hadoop-compatible file system."""

import json
import posixpath
import re
import tempfile
import uuid
from contextlib import closing
from functools import cache
from itertools import count
from typing import Any
from urllib.parse import quote, urlparse

from pyspark.sql import DataFrame, SparkSession

# The marker file that Spark writes once a folder's output is fully committed.
_SUCCESS_MARKER = "_SUCCESS"
_VERSION_LABEL = "version"
_METADATA_FILE = "note.json"


def join_path(root: str, *names: str) -> str:
    """Join path segments. Unlike ``os.path.join``, this works for URIs on every platform."""
    return "/".join([str(root).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, written: str, target: str) -> None:
    """Move the newly written folder ``written`` to ``target``, which must not exist yet."""
    file_system, target_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_get_fs_and_path(spark, written)[1], target_path):
        raise OSError(f"could not move {written} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, matching how Spark reports file paths."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def prefix_pattern(spark: SparkSession, root: str) -> str:
    """Return a regex that matches the ``<root>/`` prefix of a fully qualified path, regardless of URI encoding."""
    depth = (
        urlparse(quote(qualify_path(spark, root), safe="/:"))
        .path.rstrip("/")
        .count("/")
    )
    return rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def folder_number(folder: str) -> int:
    """Parse the number from a folder name such as ``version=3``."""
    return int(folder.rpartition("=")[2])


def next_folder(spark: SparkSession, path: str, label: str) -> str:
    """Return an unused ``<label>=<n>`` path under ``path``, numbered above all existing ones, committed or not."""
    existing_folders = matching_paths(spark, join_path(path, f"{label}=*"))
    return join_path(
        path, f"{label}={max(map(folder_number, existing_folders), default=0) + 1}"
    )


def next_version(spark: SparkSession, path: str) -> str:
    """Return the folder for the next version of the table or metadata at ``path``."""
    return next_folder(spark, path, _VERSION_LABEL)


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the committed folders that match ``pattern``, sorted by folder number."""
    success_markers = matching_paths(spark, join_path(pattern, _SUCCESS_MARKER))
    return sorted(map(posixpath.dirname, success_markers), key=folder_number)


def list_current_versions(spark: SparkSession, pattern: str) -> list[str]:
    """List the latest committed version folder under each path that matches ``pattern``."""
    folders = list_committed_folders(spark, join_path(pattern, f"{_VERSION_LABEL}=*"))
    return list({posixpath.dirname(folder): folder for folder in folders}.values())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Add the success marker to a version folder that was not written as a Spark table."""
    create_file(spark, join_path(folder, _SUCCESS_MARKER), b"")


def write_note(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write the next version of a small JSON metadata file, such as a check result."""
    folder = next_version(spark, path)
    create_file(
        spark, join_path(folder, _METADATA_FILE), json.dumps(content).encode() + b"\n"
    )
    mark_committed(spark, folder)


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read the current version of a JSON metadata file, or return None if there is none."""
    folders = list_current_versions(spark, path)
    return (
        json.loads(read_text(spark, join_path(folders[0], _METADATA_FILE)))
        if folders
        else None
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="plumbline-")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's ``spark.checkpoint.dir``.

    Only a local session, which has no other machine to share with, gets a temporary folder when
    the setting is missing.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return _local_temp_folder()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def unique_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


class ScratchSpace:
    """Truncates lineage by writing intermediate results to a unique path in the shared folder.

    A materialized table survives executor loss and has a known size on storage, which
    :func:`plumbline.operators.joins.lookup` needs to decide whether to broadcast it.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = unique_scratch_path(spark, label)
        self._steps = count()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet once and return a DataFrame that reads it back."""
        path = join_path(self._folder, f"step-{next(self._steps)}")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
