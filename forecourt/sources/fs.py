"""Small path helpers over the Hadoop file system of the session.

They work for any scheme the cluster mounts (local, HDFS, object stores),
because they go through the same file system layer Spark reads and writes
with.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file; fails if ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        status = fs.getFileStatus(hpath)
        size = int(status.getLen())
        jvm = spark.sparkContext._jvm
        buf = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, max(size, 1), False)
        return bytes(buf.toByteArray()).decode("utf-8")
    finally:
        stream.close()


def file_fingerprint(spark: SparkSession, paths: list[str]) -> list[dict]:
    """Name, size and modification time of each file, to identify a source.

    Statuses are listed once per parent folder rather than fetched file by
    file, so a table of many files costs one listing per folder. ``paths`` are
    encoded as URIs, the form in which Spark names its input files.
    """
    by_parent: dict[str, set[str]] = {}
    for p in map(unquote, paths):
        parent, _, name = p.rstrip("/").rpartition("/")
        by_parent.setdefault(parent, set()).add(name)
    out = []
    for parent in sorted(by_parent):
        fs_, hpath = _fs_and_path(spark, parent)
        for st in fs_.listStatus(hpath):
            name = str(st.getPath().getName())
            if name in by_parent[parent]:
                out.append({"path": f"{parent}/{name}", "size": int(st.getLen()),
                            "mtime": int(st.getModificationTime())})
    return sorted(out, key=lambda d: d["path"])
