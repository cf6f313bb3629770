"""Small driver-side file operations through Hadoop's FileSystem API, so the
same code works on local disk, HDFS or an object store.

Only metadata-sized files (pipeline YAML, SQL text, model descriptions,
markers) are read or written here; table data always goes through Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> None:
    fs, p = _path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Paths of the files below ``path``, sorted."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, recursive)
    found = []
    while it.hasNext():
        found.append(it.next().getPath().toString())
    return sorted(found)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none where it does not exist."""
    fs, p = _path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    return bool(fs.rename(s, d))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (with scheme), as Spark reports it."""
    fs, p = _path(spark, path)
    return fs.makeQualified(p).toString()


def uri(spark: SparkSession, path: str) -> str:
    """The escaped form of ``path`` that Spark's ``_metadata.file_path`` has."""
    fs, p = _path(spark, path)
    return fs.makeQualified(p).toUri().toString()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 text file, however long, without its line feed or a leading
    byte-order mark.  A carriage return at its end stays, to tell CRLF files by."""
    fs, p = _path(spark, path)
    lines = spark._jvm.java.util.Scanner(fs.open(p), "UTF-8").useDelimiter("\n|(?<=\r)")
    try:
        return lines.next().lstrip("\ufeff") if lines.hasNext() else ""
    finally:
        lines.close()
