"""Small file-system helpers over the Hadoop FileSystem API.

They work for any URI the cluster can reach (``file:``, ``hdfs:``,
``s3a:``...).  They handle metadata only: listings, existence checks and the
small JSON commit files of versioned tables.  Data always moves through
Spark readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path`` (sorted)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if dirs_only and not status.isDirectory():
            continue
        out.append(status.getPath().getName())
    return sorted(out)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, float]]:
    """``(path, size, modified)`` of every file at any depth, whatever its name; times in seconds."""
    fs, hpath = _fs(spark, path)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime() / 1000))
    return found


def write_text_exclusive(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fail if it already exists.

    The create call refuses to overwrite, so two writers racing for the same
    commit number cannot both succeed.
    """
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def write_bytes_exclusive(spark: SparkSession, path: str, data: bytes) -> None:
    """Create ``path`` holding ``data``; fail if it already exists."""
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    jvm = spark._jvm
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder with all its files.  Callers pass only folders that they made in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
