"""File system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Mapping, Sequence
from datetime import date

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

DATE_GLOB = "????-??-??"

# Spark's partition directory naming: the placeholder for null and the characters it escapes.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_RE = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_GLOB_ESCAPE_RE = re.compile(r"[*?\[\]{}\\]")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with its scheme and absolute path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob pattern."""
    fs, glob_path = resolve_hadoop_path(spark, f"{literal(directory)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )


def list_partition_dates(spark: SparkSession, root: str, column: str) -> list[date]:
    """Return the sorted dates of the ``<column>=<date>`` partitions under ``root``."""
    partition_paths = find(spark, root, f"{column}={DATE_GLOB}")
    return [date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths]


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return only the paths that exist."""
    return [path for path in paths if exists(spark, path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any non-hidden file in ``directory``, or None if there is none."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if not (name := statuses.next().getPath().getName()).startswith(("_", ".")):
            return f"{directory}/{name}"
    return None


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory within one file system. ``target`` must not already exist."""
    fs, source = resolve_hadoop_path(spark, path)
    _, destination = resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot move {path} to {target}")


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat it literally."""
    return _GLOB_ESCAPE_RE.sub(r"\\\g<0>", path)


def build_partition_path(root: str, values: Mapping[str, object]) -> str:
    """Build the Hive-style partition path for the given leading partition values."""
    return "/".join(
        [
            root,
            *(
                f"{name}={_escape_partition_value(value)}"
                for name, value in values.items()
            ),
        ]
    )


def _escape_partition_value(value: object) -> str:
    if value is None or value == "":
        return NULL_PARTITION_VALUE
    return _PARTITION_ESCAPE_RE.sub(lambda match: f"%{ord(match[0]):02X}", str(value))


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
