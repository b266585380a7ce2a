"""Filesystem metadata operations through Hadoop's FileSystem API.

Only metadata moves through the driver here (listings, renames, deletes);
file contents are always written and read by Spark tasks.  Paths may be on
any Hadoop-compatible filesystem (HDFS, object stores, local disk).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small new file.  It appears complete or not at all, as it is renamed only when written."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    unfinished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(unfinished, p):
        raise OSError(f"could not write {path}")


def names(spark: SparkSession, path: str, hidden: tuple[str, ...] = ("_", ".")) -> list[str]:
    """Names of the files and folders in a folder but for those that begin like ``hidden``; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(n for n in (st.getPath().getName() for st in fs.listStatus(p)) if not n.startswith(hidden))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path with wildcards."""
    fs, p = _fs(spark, pattern)
    return bool(fs.globStatus(p))


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Delete a folder tree; callers pass only folders they created in this run."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, size) of data files directly under ``path`` (hidden files skipped)."""
    fs, p = _fs(spark, path)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), int(st.getLen())))
    return out


def promote_partitions(spark: SparkSession, staging: str, column: str, root: str) -> list[str]:
    """Move each ``<staging>/<column>=<value>/part-*`` file to ``<root>/<value>``.

    Partition values are unescaped (``%2F`` back to ``/``).  An existing file
    at the target is replaced.  The staging folder, created by the caller in
    this run, is removed afterwards.
    """
    fs, sp = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    folders = [st.getPath() for st in fs.listStatus(sp)
               if st.isDirectory() and st.getPath().getName().startswith(column + "=")]

    # One step, so that a stop leaves either the old or the new file.
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE

    def move(folder) -> str:
        value = unquote(folder.getName()[len(column) + 1:])
        parts = [x for x in fs.listStatus(folder)
                 if x.isFile() and not x.getPath().getName().startswith(("_", "."))]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for {value}, found {len(parts)}")
        target = jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/" + value)
        fs.mkdirs(target.getParent())
        # Replacing takes several more calls, which only an existing file needs.
        if fs.exists(target) or not fs.rename(parts[0].getPath(), target):
            files.rename(parts[0].getPath(), fs.makeQualified(target), replace)
        return value

    # Renames are metadata calls; issue them concurrently.
    with ThreadPoolExecutor(max_workers=16) as pool:
        moved = list(pool.map(move, folders))
    fs.delete(sp, True)
    return moved
