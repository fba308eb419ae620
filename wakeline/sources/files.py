"""File system utilities built on the Hadoop API, so they work on any storage that Spark supports."""

from __future__ import annotations

import re
from contextlib import closing
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_completed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the subdirectories of `path` that contain a `_SUCCESS` marker."""
    return re.findall(
        r"([^/]+)/_SUCCESS\b", _glob_as_string(spark, f"{path}/*/_SUCCESS")
    )


def list_numeric_suffixes(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the numbers that follow `prefix` in the names of the entries in `path`. The listing is not recursive."""
    return [
        int(suffix)
        for suffix in re.findall(
            rf"/{prefix}(-?\d+)[,}}]", _glob_as_string(spark, f"{path}/{prefix}*")
        )
    ]


def glob_relative_paths(spark: SparkSession, pattern: str, prefix: str) -> list[str]:
    """Return the paths matching `pattern`, each starting at its last component that begins with `prefix`.

    Path components must not contain special characters.
    """
    return re.findall(
        rf"/({prefix}(?:(?!/{prefix})[\w.~=/-])*)(?:,(?=\w+:/)|}}$)",
        _glob_as_string(spark, pattern),
    )


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target` or, if that directory exists, move the missing entries into it. Idempotent."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)

    def move_recursively(src: JavaObject, dst: JavaObject) -> None:
        if not file_system.exists(dst):
            if not file_system.rename(src, dst):
                raise OSError(f"cannot move {src.toString()} to {dst.toString()}")
        elif file_system.isDirectory(dst):
            for child in file_system.listStatus(src):
                child_path = child.getPath()
                move_recursively(child_path, dst.suffix(f"/{child_path.getName()}"))

    if file_system.exists(source_path):
        file_system.mkdirs(target_path.getParent())
        move_recursively(source_path, target_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing contents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def remove(spark: SparkSession, owned_path: str) -> None:
    """Recursively delete a file or directory. The caller must have written it earlier in this application."""
    file_system, hadoop_path = resolve_hadoop_path(spark, owned_path)
    file_system.delete(hadoop_path, True)


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    """Return the Hadoop `Path` class and configuration. Cached because resolving each name segment is a JVM call."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _glob_as_string(spark: SparkSession, pattern: str) -> str:
    """Return the paths matching `pattern` as a single string, to fetch them from the JVM in one round trip."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matched_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    return spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(matched_paths)
