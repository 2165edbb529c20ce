"""Proxy files for input files that Spark's readers would silently skip.

Spark treats names starting with `_` or `.` as hidden, and its streaming sources ignore zero-byte
files. Such files are rare, so each is copied once to a proxy directory, under a path that encodes
the original path.
"""

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vitrine.storage import files

# Marker and temporary files written by output committers, copy tools and file managers.
_MARKER_FILE_PATTERN = (
    r"(?:^|/)(?:_SUCCESS|_started_.*|_committed_.*|_temporary|_spark_metadata|\.spark-staging-.*"
    r"|.*\._COPYING_|\..*\.crc|\..*\.tmp|\.DS_Store)$"
)

# Spark does not hide partition directories or Parquet summary files.
_HIDDEN_FILE_PATTERN = r"(?:^|/)(?:\.|_(?![^/]*=|metadata|common_metadata))"

_PROXY_DIR_PREFIX = "stand-in-for-"
_PROXY_PATH_PATTERN = rf"(?s)/{_PROXY_DIR_PREFIX}([0-9a-f]+)(/.*)"


def create_proxy_files(
    spark: SparkSession, path: str, proxy_dir: str, *, for_empty: bool = False
) -> bool:
    """Create any missing proxies in `proxy_dir` for the files at `path`.

    Hidden files are copied. With `for_empty`, zero-byte files get a proxy with one empty line.
    Returns whether any file needs a proxy, even if that proxy already exists.
    """
    needs_proxy = F.col("tail").rlike(_HIDDEN_FILE_PATTERN) | (
        F.lit(for_empty) & (F.col("size") == 0)
    )
    has_proxies = False
    for source_path in files.find_files(
        spark, path, needs_proxy, F.col("tail").rlike(_MARKER_FILE_PATTERN)
    ):
        root, subpath = re.fullmatch(
            r"(?s)([^/]+(?://[^/]+)?)(/.*)", source_path
        ).groups()
        proxy_path = f"{proxy_dir}/{_PROXY_DIR_PREFIX}{root.encode().hex()}{subpath.replace('/', '/-')}"
        if not files.exists(spark, proxy_path):
            files.copy_file(spark, source_path, proxy_path, if_empty=b"\n")
        has_proxies = True
    return has_proxies


def resolve_original_path(path_col: str) -> Column:
    """Map proxy paths in `path_col` back to their original paths, leaving other paths unchanged."""
    root, subpath = (
        f"regexp_extract({path_col}, '{_PROXY_PATH_PATTERN}', {group})"
        for group in (1, 2)
    )
    original_sql = f"string(unhex({root})) || replace({subpath}, '/-', '/')"
    return F.expr(
        f"if(contains({path_col}, '/{_PROXY_DIR_PREFIX}'), {original_sql}, {path_col})"
    )
