"""Small file-system checks made on the Spark driver through Hadoop's FileSystem API.

They work for any file system Spark can reach (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path``, as Spark reports file paths."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_entries(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder with anything in it, or an existing file."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    if fs.getFileStatus(p).isFile():
        return True
    return len(fs.listStatus(p)) > 0


def files_below(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Qualified path and size of every file in a folder, at any depth; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    out = []
    if fs.exists(p):
        entries = fs.listFiles(p, True)
        while entries.hasNext():
            entry = entries.next()
            out.append((entry.getPath().toString(), entry.getLen()))
    return out


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds any data file (names not starting with ``_`` or ``.``)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def is_within(spark: SparkSession, child: str, parent: str) -> bool:
    """Whether ``child`` is ``parent`` or lies inside it."""
    c = qualified(spark, child).rstrip("/")
    p = qualified(spark, parent).rstrip("/")
    return c == p or c.startswith(p + "/")


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing an earlier one."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
