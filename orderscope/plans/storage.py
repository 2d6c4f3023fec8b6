"""Folder bookkeeping for jobs that write: completion markers, atomic
publishing by rename, and numbered table versions.

Uses the Hadoop FileSystem of the session, so the same code works on a
local disk, HDFS or an object store connector.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    """A Spark output folder whose job committed (it holds ``_SUCCESS``)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a folder into place; a single metadata operation on file systems
    with atomic rename, so readers see the whole folder or nothing."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def key_of(text: str) -> str:
    """A short stable name for an input location."""
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def state_of(spark: SparkSession, path: str) -> str:
    """A short name for the files under a path with their sizes and times; it
    changes when the table does."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return key_of("\n".join(sorted(found)))


_VERSION = re.compile(r"^v=(\d+)$")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    out = []
    for name in list_names(spark, root):
        m = _VERSION.match(name)
        if m and is_complete(spark, f"{root}/{name}"):
            out.append(int(m.group(1)))
    return sorted(out)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    v = versions(spark, root)
    return f"{root}/v={v[-1]}" if v else None


def next_version_path(spark: SparkSession, root: str) -> str:
    taken = [int(m.group(1)) for n in list_names(spark, root) if (m := _VERSION.match(n))]
    return f"{root}/v={max(taken, default=0) + 1}"
