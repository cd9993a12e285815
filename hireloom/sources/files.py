"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically in every process."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str, empty: bool = True) -> list[str]:
    """Return the sorted paths matching a glob, skipping zero-byte files if `empty` is False."""
    statuses = (
        status for status in _glob_status(spark, pattern) if empty or status.getLen()
    )
    return sorted(status.getPath().toString() for status in statuses)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, without fetching the others."""
    matches = _glob_status(spark, pattern)
    return matches[-1].getPath().getName() if matches else None


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(rows._jdf.inputFiles())


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files."""
    # Concatenate in the JVM, because fetching a Java array takes one Py4J call per element.
    uris = _get_java_class(rows.sparkSession, "scala.Predef").genericWrapArray(
        rows._jdf.inputFiles()
    )
    return sorted(map(from_uri, uris.mkString("\n").splitlines()))


def from_uri(uri: str) -> str:
    """Normalize a file URI reported by Spark to the path format used in this module."""
    return unquote(uri).replace(":///", ":/", 1)


def literal(path: str) -> str:
    """Escape glob metacharacters so that readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a UTF-8 file without reading the rest."""
    fs, hadoop_path = _resolve_path(spark, path)
    decoder = _get_java_class(spark, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    with closing(_get_java_class(spark, "java.io.BufferedReader")(decoder)) as reader:
        return reader.readLine()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising `FileExistsError` if the target already exists."""
    fs, src = _resolve_path(spark, source)
    _, dst = _resolve_path(spark, target)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise (
            FileExistsError(target)
            if fs.exists(dst)
            else OSError(f"Can't rename {source}")
        )


def rename_over(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file and overwrite the target, atomically if the file system supports it."""
    fs, src = _resolve_path(spark, source)
    _, dst = _resolve_path(spark, target)
    if not fs.rename(src, dst):
        rename_option = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        context = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
        context.getFileContext(fs.getUri(), fs.getConf()).rename(src, dst, options)


def move_into(spark: SparkSession, paths: Sequence[str], folder: str) -> None:
    """Move files into a directory, skipping missing ones. Safe for concurrent processes."""
    for path in paths:
        fs, src = _resolve_path(spark, path)
        _, dst = _resolve_path(spark, f"{folder}/{src.getName()}")
        try:
            if fs.exists(src) and fs.mkdirs(dst.getParent()):
                rename(spark, path, dst.toString())
        except (OSError, Py4JJavaError):
            if not fs.exists(dst):
                raise


def concatenate(
    spark: SparkSession, target: str, opening: str, sources: Sequence[str], ending: str
) -> None:
    """Concatenate files into a new file between `opening` and `ending`, copying within the JVM."""
    fs, hadoop_path = _resolve_path(spark, target)
    copy_bytes = _get_java_class(spark, "org.apache.hadoop.io.IOUtils").copyBytes
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(opening.encode())
        for source in sources:
            source_fs, source_path = _resolve_path(spark, source)
            with closing(source_fs.open(source_path)) as content:
                copy_bytes(content, stream, _COPY_BUFFER_BYTES)
        stream.write(ending.encode())


def create(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small file. The path must not already exist."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/_{name}.{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content.encode())
    rename(spark, temp_path, path)


class TemporaryFolder:
    """Context manager for a randomly named directory that is deleted recursively on exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._path = f"{parent}/temporary-{uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self._path)

    def __enter__(self) -> str:
        self._system.mkdirs(self._location)
        return self._path

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._location, True)
