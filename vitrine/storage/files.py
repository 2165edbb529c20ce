"""File system operations that PySpark has no API for, supported on any Hadoop file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Parses the output of Hadoop's `FileStatus.toString()`.
_FILE_STATUS_PATTERN = r"(?s)\{path=(.*); isDirectory=(true|false)(?:; length=(\d+))?"


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_paths_to_strings(spark: SparkSession, paths: JavaObject) -> list[str]:
    """Convert a Java array of paths to strings in bulk, avoiding a Py4J call per element."""
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path, including its scheme."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_literal_path(uri: str) -> str:
    """Decode a scanned file's `uri` and escape glob characters so readers match only that file."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(uri))


def _java_array_to_df(spark: SparkSession, java_array: JavaObject) -> DataFrame:
    """Convert a Java array to a DataFrame with a string column `value`, entirely in the JVM."""
    wrap_array = spark._jvm.scala.Predef.genericWrapArray
    joined = wrap_array(java_array).addString(
        spark._jvm.scala.collection.mutable.StringBuilder(), "\0"
    )
    strings = wrap_array(
        spark._jvm.java.util.regex.Pattern.compile("\0").split(joined)
    ).toList()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    df = DataFrame(spark._jsparkSession.createDataset(strings, encoder).toDF(), spark)
    return df.where("value != ''")


def list_input_files(scan: DataFrame) -> tuple[DataFrame, int]:
    """Return a scan's input files, including empty ones, and the file count.

    Paths in the `file` column use the same format as `_metadata.file_path`.
    """
    uris = scan._jdf.inputFiles()
    file = F.regexp_replace("value", r"^(\w+):///", "$1:/").alias("file")
    return _java_array_to_df(scan.sparkSession, uris).select(file), len(uris)


def find_files(
    spark: SparkSession, pattern: str, include: Column, exclude: Column
) -> Iterator[str]:
    """Recursively yield the paths of files at or under the glob `pattern` that satisfy `include`.

    Both predicates can reference a file's `size` and `tail` (its name plus any directories between
    it and the pattern). Entries matching `exclude` are neither returned nor traversed. Filtering
    runs in the JVM, so non-matching files are never collected to Python.
    """
    fs, hadoop_path = _open(spark, pattern)
    path, is_dir, size = (
        F.regexp_extract("value", _FILE_STATUS_PATTERN, n) for n in (1, 2, 3)
    )
    columns = {
        "path": path,
        "is_folder": is_dir == "true",
        "size": size.try_cast("long"),
    }
    statuses, depth = fs.globStatus(hadoop_path), 0
    while statuses:
        relative_path = F.substring_index(path, "/", -max(depth, 1))
        status_df = _java_array_to_df(spark, statuses).withColumns(
            columns | {"tail": relative_path}
        )
        matches = status_df.where((F.col("is_folder") | include) & ~exclude).collect()
        yield from (entry.path for entry in matches if not entry.is_folder)
        directories = _to_java_paths(
            spark, [entry.path for entry in matches if entry.is_folder]
        )
        statuses = fs.listStatus(directories)
        depth = depth + 1


def _to_java_paths(spark: SparkSession, paths: list[str]) -> JavaObject:
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    java_array = spark.sparkContext._gateway.new_array(path_class, len(paths))
    for index, path in enumerate(paths):
        java_array[index] = path_class(path)
    return java_array


def copy_file(
    spark: SparkSession, source: str, target: str, *, if_empty: bytes = b""
) -> None:
    """Copy a file to a temporary path and rename it, so `target` only appears once complete."""
    (src_fs, src_path), (dst_fs, dst_path) = _open(spark, source), _open(spark, target)
    tmp_path = _open(spark, f"{target.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp")[1]
    with closing(src_fs.open(src_path)) as in_stream, closing(
        dst_fs.create(tmp_path)
    ) as out_stream:
        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
            in_stream, out_stream, 1 << 16
        )
        if not out_stream.getPos():
            out_stream.write(if_empty)
    if not dst_fs.rename(tmp_path, dst_path):
        raise OSError(f"cannot copy {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


@contextmanager
def opening_input() -> Iterator[None]:
    """Translate Spark's `PATH_NOT_FOUND` error into `FileNotFoundError`."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(
            f"no such input: {error.getMessageParameters()['path']}"
        ) from None


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _open(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(
        path.rpartition("/")[2] for path in _java_paths_to_strings(spark, paths)
    )


class TemporaryFolder:
    """A temporary directory named `prefix` plus a random suffix, deleted on application exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._file_system, self._location = _open(spark, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self.path: str = self._file_system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
